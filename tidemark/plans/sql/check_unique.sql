-- Rows whose non-NULL value occurs more than once, and the number of distinct values.
WITH cells AS (
  SELECT 'shipments' AS table_name, column_name, nullif(v, chr(0)) AS v FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM shipments) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'tracking_scans', column_name, nullif(v, chr(0)) FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM tracking_scans) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'accounts', column_name, nullif(v, chr(0)) FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM accounts) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'depots', column_name, nullif(v, chr(0)) FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM depots) ON COLUMNS(*) INTO NAME column_name VALUE v)
),
specs AS (
  SELECT spec_id, table_name, column_name
  FROM check_specs WHERE enabled AND rule = 'expect_column_values_to_be_unique'
),
per_value AS (
  SELECT table_name, column_name, v, count(*) AS n FROM cells WHERE v IS NOT NULL GROUP BY ALL
),
per_column AS (
  SELECT table_name, column_name, sum(CASE WHEN n > 1 THEN n ELSE 0 END)::BIGINT AS failed_rows, count(*)::BIGINT AS distinct_values
  FROM per_value GROUP BY ALL
)
SELECT s.spec_id, s.table_name, s.column_name, coalesce(p.failed_rows = 0, false) AS passed, p.failed_rows, p.distinct_values
FROM specs s LEFT JOIN per_column p USING (table_name, column_name)
