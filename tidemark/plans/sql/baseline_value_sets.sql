-- Values of shipment code columns seen before 2025-07-01 UTC, with their row counts.
SELECT column_name, value, count(*)::BIGINT AS rows FROM (
  SELECT 'status' AS column_name, status AS value FROM shipments WHERE booked_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
  UNION ALL SELECT 'service_level', service_level FROM shipments WHERE booked_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
  UNION ALL SELECT 'dest_country', dest_country FROM shipments WHERE booked_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
) WHERE value IS NOT NULL GROUP BY ALL
