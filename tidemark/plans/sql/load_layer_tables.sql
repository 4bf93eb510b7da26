-- Row count of each bronze table.
SELECT 'accounts' AS table_name, count(*)::BIGINT AS rows FROM accounts
UNION ALL SELECT 'depots', count(*) FROM depots
UNION ALL SELECT 'shipments', count(*) FROM shipments
UNION ALL SELECT 'tracking_scans', count(*) FROM tracking_scans
