-- Meters with one register value over at least 24 read times after 2024-02-23.
SELECT feed, meter_id, min(reading_value) AS reading_value, CAST(count(DISTINCT reading_datetime) AS INTEGER) AS readings
FROM {{raw_readings}} x
WHERE reading_datetime > TIMESTAMP '2024-02-23 00:00:00' AND reading_value IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT reading_datetime) >= 24 AND count(DISTINCT reading_value) = 1
