WITH cells AS (
  SELECT 'shipments' AS table_name, CAST(date_trunc('month', booked_at AT TIME ZONE 'UTC') AS DATE) AS month, unnest([
    {c: 'tracking_no', s: tracking_no, x: NULL::DOUBLE}, {c: 'origin_depot', s: origin_depot, x: NULL}, {c: 'dest_country', s: dest_country, x: NULL},
    {c: 'dest_postcode', s: dest_postcode, x: NULL}, {c: 'service_level', s: service_level, x: NULL}, {c: 'weight_kg', s: NULL, x: weight_kg},
    {c: 'declared_value_eur', s: NULL, x: declared_value_eur}, {c: 'status', s: status, x: NULL}, {c: 'pickup_date_text', s: pickup_date_text, x: NULL},
    {c: 'fragile_flag', s: fragile_flag, x: NULL}, {c: 'consignee_email', s: consignee_email, x: NULL}, {c: 'consignee_phone', s: consignee_phone, x: NULL},
    {c: 'notes', s: notes, x: NULL}, {c: 'source_file', s: source_file, x: NULL}], recursive := true)
  FROM shipments
  UNION ALL
  SELECT 'tracking_scans', CAST(date_trunc('month', scan_ts AT TIME ZONE 'UTC') AS DATE), unnest([
    {c: 'scan_seq', s: NULL::VARCHAR, x: scan_seq::DOUBLE}, {c: 'depot_code', s: depot_code, x: NULL}, {c: 'event_code', s: event_code, x: NULL},
    {c: 'scanner_id', s: scanner_id, x: NULL}, {c: 'temperature_c', s: NULL, x: temperature_c}, {c: 'lat', s: NULL, x: lat}, {c: 'lon', s: NULL, x: lon},
    {c: 'payload', s: payload, x: NULL}], recursive := true)
  FROM tracking_scans
), counts AS (
  SELECT table_name, c, month, s, CASE WHEN NOT isnan(x) THEN x END AS x, count(*) AS n FROM cells WHERE month IS NOT NULL GROUP BY ALL
), months AS (
  SELECT table_name, c, month, sum(n) AS rows, coalesce(sum(n) FILTER (s IS NULL AND x IS NULL), 0) AS nulls FROM counts GROUP BY ALL
), firsts AS (
  SELECT table_name, c, s, x, min(month) AS month FROM counts WHERE s IS NOT NULL OR x IS NOT NULL GROUP BY ALL
), new AS (
  SELECT table_name, c, month, count(*) AS new_values FROM firsts GROUP BY ALL
), pairs AS (
  SELECT table_name, c, month, s, x, sum(now) AS now, sum(before) AS before FROM (
    SELECT table_name, c, month, s, x, n AS now, 0 AS before FROM counts
    UNION ALL SELECT table_name, c, CAST(month + INTERVAL 1 MONTH AS DATE), s, x, 0, n FROM counts)
  WHERE s IS NOT NULL OR x IS NOT NULL GROUP BY ALL
), shares AS (
  SELECT *, now / sum(now) OVER w - before / sum(before) OVER w AS apart,
    sum(now) OVER (w ORDER BY x) / sum(now) OVER w - sum(before) OVER (w ORDER BY x) / sum(before) OVER w AS gap,
    sum(now) OVER w > 0 AND sum(before) OVER w > 0 AS comparable
  FROM pairs WINDOW w AS (PARTITION BY table_name, c, month)
), shifts AS (
  SELECT table_name, c, month, CASE WHEN count(s) > 0 THEN sum(abs(apart)) / 2 ELSE max(abs(gap)) END AS shift FROM shares WHERE comparable GROUP BY ALL
)
SELECT table_name, c AS column_name, month, CAST(rows AS BIGINT) AS rows, CAST(nulls AS BIGINT) AS nulls, coalesce(new_values, 0) AS new_values, shift
FROM months LEFT JOIN new USING (table_name, c, month) LEFT JOIN shifts USING (table_name, c, month)
