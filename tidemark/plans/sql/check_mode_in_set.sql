-- The most common non-NULL value (ties to the smallest) and whether its approved set holds it.
WITH cells AS (
  SELECT 'shipments' AS table_name, column_name, nullif(v, chr(0)) AS v FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM shipments) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'tracking_scans', column_name, nullif(v, chr(0)) FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM tracking_scans) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'accounts', column_name, nullif(v, chr(0)) FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM accounts) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'depots', column_name, nullif(v, chr(0)) FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM depots) ON COLUMNS(*) INTO NAME column_name VALUE v)
),
specs AS (
  SELECT spec_id, table_name, column_name,
         json_extract_string(args, '$.value_set') AS value_set
  FROM check_specs WHERE enabled AND rule = 'expect_column_most_common_value_to_be_in_set'
),
counts AS (
  SELECT s.spec_id, s.table_name, s.column_name, s.value_set, c.v, count(*) AS n
  FROM specs s JOIN cells c USING (table_name, column_name) WHERE c.v IS NOT NULL GROUP BY ALL
),
mode AS (
  SELECT spec_id, table_name, column_name, value_set, arg_min(v, (-n, v)) AS observed FROM counts GROUP BY ALL
)
SELECT m.spec_id, m.table_name, m.column_name,
       coalesce(EXISTS (SELECT 1 FROM approved_values a WHERE a.set_name = m.value_set AND a.value = m.observed), false) AS passed,
       m.observed
FROM mode m
