-- Required contract columns missing from a bronze table, or missing tables, as Schema failures.
WITH cols AS (
  SELECT 'shipments' AS table_name, column_name FROM (DESCRIBE shipments)
  UNION ALL SELECT 'tracking_scans', column_name FROM (DESCRIBE tracking_scans)
  UNION ALL SELECT 'accounts', column_name FROM (DESCRIBE accounts)
  UNION ALL SELECT 'depots', column_name FROM (DESCRIBE depots)
),
req AS (SELECT DISTINCT table_name, column_name FROM contract_columns WHERE required)
SELECT r.table_name AS "Table", r.column_name AS "Column", 'Schema' AS Failure_Type,
       CASE WHEN r.table_name IN (SELECT table_name FROM cols) THEN 'Column ' || r.column_name || ' does not exist'
            ELSE 'Table ' || r.table_name || ' does not exist' END AS Failed_Value
FROM req r
WHERE NOT EXISTS (SELECT 1 FROM cols c WHERE c.table_name = r.table_name AND c.column_name = r.column_name)
