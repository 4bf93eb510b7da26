-- KL divergence (natural log) of observed category shares from expected weights.
WITH cells AS (
  SELECT 'shipments' AS table_name, column_name, nullif(v, chr(0)) AS v FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM shipments) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'tracking_scans', column_name, nullif(v, chr(0)) FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM tracking_scans) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'accounts', column_name, nullif(v, chr(0)) FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM accounts) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'depots', column_name, nullif(v, chr(0)) FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM depots) ON COLUMNS(*) INTO NAME column_name VALUE v)
),
specs AS (
  SELECT spec_id, table_name, column_name,
         TRY_CAST(json_extract_string(args, '$.threshold') AS DOUBLE) AS threshold
  FROM check_specs WHERE enabled AND rule = 'expect_column_kl_divergence_to_be_less_than'
),
counts AS (
  SELECT s.spec_id, s.table_name, s.column_name, s.threshold, c.v, count(*) AS n
  FROM specs s JOIN cells c USING (table_name, column_name) WHERE c.v IS NOT NULL GROUP BY ALL
),
q AS (SELECT table_name, column_name, category, sum(weight) AS w FROM expected_dists WHERE category IS NOT NULL GROUP BY ALL),
terms AS (
  SELECT c.*, sum(n) OVER (PARTITION BY spec_id) AS total, q.w
  FROM counts c LEFT JOIN q ON q.table_name = c.table_name AND q.column_name = c.column_name AND q.category = c.v
),
kl AS (
  SELECT spec_id, table_name, column_name, threshold,
         CASE WHEN count_if(w IS NULL OR w <= 0) > 0 THEN 'Infinity'::DOUBLE
              ELSE sum((n / total) * ln((n / total) / w)) END AS observed
  FROM terms GROUP BY ALL
)
SELECT s.spec_id, s.table_name, s.column_name, coalesce(kl.observed < s.threshold, false) AS passed, kl.observed
FROM specs s LEFT JOIN kl USING (spec_id)
