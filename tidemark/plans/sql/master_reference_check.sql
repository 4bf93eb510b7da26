-- Foreign-key values absent from their master table, with the rows carrying each.
SELECT 'shipments.shipper_id' AS check_name, shipper_id::VARCHAR AS value, count(*)::BIGINT AS rows
FROM shipments WHERE shipper_id IS NOT NULL AND shipper_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'shipments.origin_depot', origin_depot, count(*)
FROM shipments WHERE origin_depot IS NOT NULL AND origin_depot NOT IN (SELECT depot_code FROM depots WHERE depot_code IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'tracking_scans.depot_code', depot_code, count(*)
FROM tracking_scans WHERE depot_code IS NOT NULL AND depot_code NOT IN (SELECT depot_code FROM depots WHERE depot_code IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'tracking_scans.shipment_id', shipment_id::VARCHAR, count(*)
FROM tracking_scans WHERE shipment_id IS NOT NULL AND shipment_id NOT IN (SELECT shipment_id FROM shipments WHERE shipment_id IS NOT NULL) GROUP BY ALL
