-- Delay between reading and arrival, per feed and reading day.
WITH r AS (SELECT 'A' AS feed, reading_datetime AS read_at, ingest_watermark AS mark FROM feed_a
           UNION ALL SELECT 'B', read_date_time, ingest_watermark FROM feed_b),
t AS (SELECT feed, read_at, try_strptime(mark, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%gZ']) AS arrival
      FROM r WHERE read_at IS NOT NULL)
SELECT feed, CAST(read_at AS DATE) AS reading_date, count(*) AS row_count, count(*) FILTER (arrival - read_at > INTERVAL 24 HOUR) AS late_rows,
       max(epoch_ms(arrival) - epoch_ms(read_at)) / 3600000.0 AS max_delay_hours, count(*) FILTER (arrival IS NULL) AS unparsed
FROM t GROUP BY 1, 2
