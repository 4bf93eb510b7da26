-- max of the non-NULL, non-NaN values against [lo, hi] per enabled spec.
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
  FROM check_specs WHERE enabled AND rule = 'expect_column_max_to_be_between'
),
obs AS (
  SELECT s.spec_id, s.table_name, s.column_name, s.lo, s.hi, max(x)::DOUBLE AS observed
  FROM specs s JOIN (SELECT table_name, column_name, CASE WHEN isnan(TRY_CAST(c.v AS DOUBLE)) THEN NULL ELSE TRY_CAST(c.v AS DOUBLE) END AS x FROM cells c) c USING (table_name, column_name)
  GROUP BY ALL
)
SELECT spec_id, table_name, column_name,
       coalesce(observed IS NOT NULL AND (lo IS NULL OR observed >= lo) AND (hi IS NULL OR observed <= hi), false) AS passed,
       observed
FROM obs
