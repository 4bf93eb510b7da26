-- Linearly interpolated quantiles of the non-NULL, non-NaN values, each against its bounds.
WITH cells AS (
  SELECT 'shipments' AS table_name, column_name, nullif(v, chr(0)) AS v FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM shipments) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'tracking_scans', column_name, nullif(v, chr(0)) FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM tracking_scans) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'accounts', column_name, nullif(v, chr(0)) FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM accounts) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'depots', column_name, nullif(v, chr(0)) FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM depots) ON COLUMNS(*) INTO NAME column_name VALUE v)
),
specs AS (
  SELECT spec_id, table_name, column_name,
         json_extract(args, '$.quantiles') AS qs
  FROM check_specs WHERE enabled AND rule = 'expect_column_quantile_values_to_be_between'
),
wanted AS (
  SELECT spec_id, table_name, column_name,
         TRY_CAST(q->>0 AS DOUBLE) AS p, TRY_CAST(q->>1 AS DOUBLE) AS lo, TRY_CAST(q->>2 AS DOUBLE) AS hi
  FROM specs, unnest(json_extract(qs, '$[*]')) AS t(q)
),
vals AS (
  SELECT s.spec_id, CASE WHEN isnan(TRY_CAST(c.v AS DOUBLE)) THEN NULL ELSE TRY_CAST(c.v AS DOUBLE) END AS x
  FROM specs s JOIN cells c USING (table_name, column_name)
),
ranked AS (
  SELECT spec_id, x, row_number() OVER (PARTITION BY spec_id ORDER BY x) - 1 AS r, count(*) OVER (PARTITION BY spec_id) AS n
  FROM vals WHERE x IS NOT NULL
),
sizes AS (SELECT spec_id, max(n) AS n FROM ranked GROUP BY spec_id),
obs AS (
  SELECT w.spec_id, w.p, w.table_name, w.column_name, w.lo, w.hi,
         (a.x + (b.x - a.x) * (w.p * (z.n - 1) - floor(w.p * (z.n - 1))))::DOUBLE AS observed
  FROM wanted w
  LEFT JOIN sizes z ON z.spec_id = w.spec_id
  LEFT JOIN ranked a ON a.spec_id = w.spec_id AND a.r = floor(w.p * (z.n - 1))
  LEFT JOIN ranked b ON b.spec_id = w.spec_id AND b.r = ceil(w.p * (z.n - 1))
),
verdict AS (
  SELECT *, coalesce(observed IS NOT NULL AND (lo IS NULL OR observed >= lo) AND (hi IS NULL OR observed <= hi), false) AS quantile_passed
  FROM obs
)
SELECT spec_id, p, table_name, column_name, observed, quantile_passed, bool_and(quantile_passed) OVER (PARTITION BY spec_id) AS passed
FROM verdict
