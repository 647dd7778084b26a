SELECT 'A' AS feed, meter_id, reading_datetime AS ts, max(reading_value) AS v
FROM feed_a WHERE reading_datetime IS NOT NULL AND reading_value IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'B', meter_id, read_date_time, max(reading)
FROM feed_b WHERE read_date_time IS NOT NULL AND reading IS NOT NULL GROUP BY ALL
