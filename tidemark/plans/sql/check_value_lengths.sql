-- Non-NULL values whose character length lies outside [lo, hi].
WITH cells AS (
  SELECT 'shipments' AS table_name, column_name, nullif(v, chr(0)) AS v FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM shipments) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'tracking_scans', column_name, nullif(v, chr(0)) FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM tracking_scans) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'accounts', column_name, nullif(v, chr(0)) FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM accounts) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'depots', column_name, nullif(v, chr(0)) FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM depots) ON COLUMNS(*) INTO NAME column_name VALUE v)
),
specs AS (
  SELECT spec_id, table_name, column_name,
         TRY_CAST(json_extract_string(args, '$.lo') AS DOUBLE) AS lo,
         TRY_CAST(json_extract_string(args, '$.hi') AS DOUBLE) AS hi
  FROM check_specs WHERE enabled AND rule = 'expect_column_value_lengths_to_be_between'
)
SELECT s.spec_id, s.table_name, s.column_name,
       count_if(c.v IS NOT NULL AND ((s.lo IS NOT NULL AND length(c.v) < s.lo) OR (s.hi IS NOT NULL AND length(c.v) > s.hi))) = 0 AS passed,
       count_if(c.v IS NOT NULL AND ((s.lo IS NOT NULL AND length(c.v) < s.lo) OR (s.hi IS NOT NULL AND length(c.v) > s.hi)))::BIGINT AS failed_rows
FROM specs s JOIN cells c USING (table_name, column_name)
GROUP BY ALL
