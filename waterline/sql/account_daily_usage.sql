-- Daily consumption per account, each meter reading once.
WITH r AS (
  SELECT DISTINCT businesspartnernumber, contractaccount, feed, headend_meter_id, reading_datetime, consumption
  FROM {{combined_daily}} d
)
SELECT businesspartnernumber, contractaccount, CAST(reading_datetime AS DATE) AS reading_date,
       sum(consumption)::DECIMAL(38,2) AS consumption, count(DISTINCT (feed, headend_meter_id)) AS meters
FROM r GROUP BY 1, 2, 3
