-- Missing weights filled with the median, missing declared values with the mean.
WITH s AS (
  SELECT quantile_cont(weight_kg, 0.5) FILTER (WHERE NOT isnan(weight_kg)) AS med,
         avg(declared_value_eur) FILTER (WHERE NOT isnan(declared_value_eur)) AS mean
  FROM shipments
)
SELECT shipment_id,
       CASE WHEN weight_kg IS NULL OR isnan(weight_kg) THEN med ELSE weight_kg END AS weight_kg,
       CASE WHEN declared_value_eur IS NULL OR isnan(declared_value_eur) THEN mean ELSE declared_value_eur END AS declared_value_eur
FROM shipments, s
