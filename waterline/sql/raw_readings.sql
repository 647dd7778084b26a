-- Both raw feeds with a read time.
SELECT 'A' AS feed, meter_id, reading_datetime, reading_value, ingest_watermark FROM feed_a
WHERE reading_datetime IS NOT NULL
UNION ALL
SELECT 'B', meter_id, read_date_time, reading, ingest_watermark FROM feed_b WHERE read_date_time IS NOT NULL
