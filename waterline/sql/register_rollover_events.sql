-- Readings below the one before: a register that wrapped around, or one that ran backwards.
WITH r AS (SELECT DISTINCT meter_id, reading_datetime, reading_value FROM feed_a WHERE reading_datetime IS NOT NULL),
d AS (SELECT *, lag(reading_value) OVER (PARTITION BY meter_id ORDER BY reading_datetime, reading_value NULLS FIRST) AS previous_value FROM r)
SELECT meter_id, reading_datetime, previous_value, reading_value, CAST(round(reading_value - previous_value, 2) AS DECIMAL(18, 2)) AS consumption,
       CASE WHEN previous_value >= 900000 AND reading_value < 100000 THEN 'rollover' ELSE 'reversal' END AS kind
FROM d WHERE round(reading_value - previous_value, 2) < 0
