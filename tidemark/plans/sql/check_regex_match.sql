-- Non-NULL values containing no match of the spec's pattern.
WITH cells AS (
  SELECT 'shipments' AS table_name, column_name, nullif(v, chr(0)) AS v FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM shipments) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'tracking_scans', column_name, nullif(v, chr(0)) FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM tracking_scans) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'accounts', column_name, nullif(v, chr(0)) FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM accounts) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'depots', column_name, nullif(v, chr(0)) FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM depots) ON COLUMNS(*) INTO NAME column_name VALUE v)
),
specs AS (
  SELECT spec_id, table_name, column_name,
         json_extract_string(args, '$.pattern') AS pattern
  FROM check_specs WHERE enabled AND rule = 'expect_column_values_to_match_regex'
)
SELECT s.spec_id, s.table_name, s.column_name,
       count_if(c.v IS NOT NULL AND NOT regexp_matches(c.v, s.pattern)) = 0 AS passed,
       count_if(c.v IS NOT NULL AND NOT regexp_matches(c.v, s.pattern))::BIGINT AS failed_rows
FROM specs s JOIN cells c USING (table_name, column_name)
GROUP BY ALL
