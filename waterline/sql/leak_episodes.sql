-- Unbroken runs of at least 24 hourly readings above the minimum flow. Within a run, time minus position is constant.
WITH h AS (SELECT DISTINCT feed, headend_meter_id, reading_datetime, consumption FROM {{union_feeds}} u WHERE consumption > 5),
n AS (SELECT *, reading_datetime - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY feed, headend_meter_id ORDER BY reading_datetime) AS run FROM h)
SELECT feed, headend_meter_id, min(reading_datetime) AS episode_start, max(reading_datetime) AS episode_end, CAST(count(*) AS INTEGER) AS hours,
       sum(consumption) AS total_consumption, min(consumption) AS min_flow
FROM n GROUP BY feed, headend_meter_id, run HAVING count(*) >= 24
