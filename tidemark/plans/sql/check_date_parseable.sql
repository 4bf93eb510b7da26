-- Non-NULL values that read as a real calendar date in none of the spec's formats.
WITH cells AS (
  SELECT 'shipments' AS table_name, column_name, nullif(v, chr(0)) AS v FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM shipments) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'tracking_scans', column_name, nullif(v, chr(0)) FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM tracking_scans) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'accounts', column_name, nullif(v, chr(0)) FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM accounts) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'depots', column_name, nullif(v, chr(0)) FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM depots) ON COLUMNS(*) INTO NAME column_name VALUE v)
),
specs AS (
  SELECT spec_id, table_name, column_name,
         coalesce(json_extract_string(args, '$.formats')::VARCHAR[], ['yyyy-MM-dd']) AS formats
  FROM check_specs WHERE enabled AND rule = 'expect_column_values_to_be_dateutil_parseable'
),
flagged AS (
  SELECT s.spec_id, s.table_name, s.column_name, c.v,
         len(list_filter(s.formats, lambda f:
            regexp_full_match(c.v, replace(replace(replace(regexp_replace(f, '([./])', '\\\1', 'g'), 'yyyy', '[0-9]{4}'), 'MM', '[0-9]{2}'), 'dd', '[0-9]{2}'))
            AND TRY_CAST(substr(c.v, strpos(f, 'yyyy'), 4) || '-' || substr(c.v, strpos(f, 'MM'), 2) || '-' || substr(c.v, strpos(f, 'dd'), 2) AS DATE) IS NOT NULL)) > 0 AS ok
  FROM specs s JOIN cells c USING (table_name, column_name)
)
SELECT spec_id, table_name, column_name, count_if(v IS NOT NULL AND NOT ok) = 0 AS passed,
       count_if(v IS NOT NULL AND NOT ok)::BIGINT AS failed_rows
FROM flagged GROUP BY ALL
