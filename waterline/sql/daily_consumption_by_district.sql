-- Daily consumption and reporting meters per regional grouping, each meter reading once.
WITH r AS (
  SELECT DISTINCT regionalstructuregrouping, feed, headend_meter_id, reading_datetime, consumption
  FROM {{combined_daily}} d
)
SELECT regionalstructuregrouping, CAST(reading_datetime AS DATE) AS reading_date,
       sum(consumption)::DECIMAL(38,2) AS total_consumption,
       count(DISTINCT (feed, headend_meter_id)) AS meters
FROM r GROUP BY 1, 2
