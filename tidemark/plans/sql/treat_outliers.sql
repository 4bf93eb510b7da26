-- Weights clipped to the interquartile fences (k = 1.5) of the non-NULL, non-NaN values.
WITH q AS (
  SELECT quantile_cont(weight_kg, 0.25) AS q1, quantile_cont(weight_kg, 0.75) AS q3
  FROM shipments WHERE weight_kg IS NOT NULL AND NOT isnan(weight_kg)
)
SELECT shipment_id,
       CASE WHEN isnan(weight_kg) THEN weight_kg
            WHEN weight_kg < q1 - 1.5 * (q3 - q1) THEN q1 - 1.5 * (q3 - q1)
            WHEN weight_kg > q3 + 1.5 * (q3 - q1) THEN q3 + 1.5 * (q3 - q1)
            ELSE weight_kg END AS weight_kg
FROM shipments, q
