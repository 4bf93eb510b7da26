-- NULL (or NaN) values per enabled not-null spec; unknown tables or columns fail with NULL counts.
WITH cells AS (
  SELECT 'shipments' AS table_name, column_name, nullif(v, chr(0)) AS v FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM shipments) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'tracking_scans', column_name, nullif(v, chr(0)) FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM tracking_scans) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'accounts', column_name, nullif(v, chr(0)) FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM accounts) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'depots', column_name, nullif(v, chr(0)) FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM depots) ON COLUMNS(*) INTO NAME column_name VALUE v)
),
specs AS (
  SELECT spec_id, table_name, column_name
  FROM check_specs WHERE enabled AND rule = 'expect_column_values_to_not_be_null'
),
types AS (
  SELECT 'shipments' AS table_name, column_name, column_type FROM (DESCRIBE shipments)
  UNION ALL SELECT 'tracking_scans', column_name, column_type FROM (DESCRIBE tracking_scans)
  UNION ALL SELECT 'accounts', column_name, column_type FROM (DESCRIBE accounts)
  UNION ALL SELECT 'depots', column_name, column_type FROM (DESCRIBE depots)
),
counts AS (
  SELECT c.table_name, c.column_name,
         count_if(c.v IS NULL OR (t.column_type IN ('DOUBLE', 'FLOAT') AND isnan(TRY_CAST(c.v AS DOUBLE))))::BIGINT AS n
  FROM cells c JOIN types t USING (table_name, column_name)
  GROUP BY ALL
)
SELECT s.spec_id, s.table_name, s.column_name, coalesce(n = 0, false) AS passed, n AS failed_rows
FROM specs s LEFT JOIN counts USING (table_name, column_name)
