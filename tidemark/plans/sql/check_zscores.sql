-- Values whose absolute z-score (sample deviation) reaches the threshold.
WITH cells AS (
  SELECT 'shipments' AS table_name, column_name, nullif(v, chr(0)) AS v FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM shipments) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'tracking_scans', column_name, nullif(v, chr(0)) FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM tracking_scans) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'accounts', column_name, nullif(v, chr(0)) FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM accounts) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'depots', column_name, nullif(v, chr(0)) FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM depots) ON COLUMNS(*) INTO NAME column_name VALUE v)
),
specs AS (
  SELECT spec_id, table_name, column_name,
         TRY_CAST(json_extract_string(args, '$.threshold') AS DOUBLE) AS threshold
  FROM check_specs WHERE enabled AND rule = 'expect_column_value_z_scores_to_be_less_than'
),
vals AS (SELECT s.*, CASE WHEN isnan(TRY_CAST(c.v AS DOUBLE)) THEN NULL ELSE TRY_CAST(c.v AS DOUBLE) END AS x FROM specs s JOIN cells c USING (table_name, column_name)),
stats AS (SELECT spec_id, avg(x) AS m, stddev_samp(x) AS sd FROM vals GROUP BY spec_id)
SELECT v.spec_id, v.table_name, v.column_name,
       count_if(x IS NOT NULL AND sd > 0 AND abs(x - m) / sd >= threshold) = 0 AS passed,
       count_if(x IS NOT NULL AND sd > 0 AND abs(x - m) / sd >= threshold)::BIGINT AS failed_rows
FROM vals v JOIN stats USING (spec_id) GROUP BY ALL
