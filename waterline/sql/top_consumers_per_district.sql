-- Ten largest billed consumers of 2023 per district.
WITH t AS (
  SELECT m.district, b.meter_id, sum(b.consumption_gl)::DECIMAL(38,3) AS total
  FROM billing_reads b
  JOIN meters m ON m.meter_id = b.meter_id AND m.installation = b.installation AND m.register = b.register
  WHERE b.meter_reading_time >= TIMESTAMP '2023-01-01' AND b.meter_reading_time < TIMESTAMP '2024-01-01'
    AND b.consumption_gl IS NOT NULL AND m.district IS NOT NULL
  GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY district ORDER BY total DESC, meter_id) AS k FROM t)
SELECT district, CAST(k AS INTEGER) AS consumer_rank, meter_id, total FROM r WHERE k <= 10
