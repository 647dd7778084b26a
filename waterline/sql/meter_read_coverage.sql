-- On-the-hour times present, hours missing and off-grid times per feed, meter and day.
WITH r AS (SELECT DISTINCT feed, meter_id, reading_datetime FROM {{raw_readings}} x)
SELECT feed, meter_id, CAST(reading_datetime AS DATE) AS reading_date,
       CAST(count(*) FILTER (WHERE date_trunc('hour', reading_datetime) = reading_datetime) AS INTEGER) AS hours_present,
       CAST(24 - count(*) FILTER (WHERE date_trunc('hour', reading_datetime) = reading_datetime) AS INTEGER) AS hours_missing,
       CAST(count(*) FILTER (WHERE date_trunc('hour', reading_datetime) <> reading_datetime) AS INTEGER) AS off_grid
FROM r GROUP BY 1, 2, 3
