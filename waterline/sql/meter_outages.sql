WITH rows AS (
  SELECT 'A' AS feed, meter_id, reading_datetime AS ts, ingest_watermark AS w FROM feed_a
  UNION ALL SELECT 'B', meter_id, read_date_time, ingest_watermark FROM feed_b),
seen AS (
  SELECT DISTINCT feed, meter_id, ts FROM (SELECT *, try_cast(replace(replace(w, 'T', ' '), 'Z', '') AS TIMESTAMP) AS arrived FROM rows)
  WHERE arrived >= ts AND arrived <= ts + INTERVAL 14 DAY),
gaps AS (SELECT feed, meter_id, ts AS last_seen, lead(ts) OVER (PARTITION BY feed, meter_id ORDER BY ts) AS back_at FROM seen)
SELECT feed, meter_id, last_seen, back_at,
  (epoch_us(coalesce(back_at, TIMESTAMP '2024-03-01')) - epoch_us(last_seen)) // 3600000000 AS hours_silent
FROM gaps WHERE coalesce(back_at, TIMESTAMP '2024-03-01') - last_seen >= INTERVAL 3 HOUR
