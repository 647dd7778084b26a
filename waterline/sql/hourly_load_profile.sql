-- Mean hourly consumption by hour of day per regional grouping, each meter reading once.
WITH r AS (
  SELECT DISTINCT regionalstructuregrouping, feed, headend_meter_id, reading_datetime, consumption
  FROM {{union_feeds}} h
)
SELECT regionalstructuregrouping, CAST(hour(reading_datetime) AS INTEGER) AS hour_of_day,
       avg(CAST(consumption AS DOUBLE)) AS avg_consumption, count(*) AS readings
FROM r GROUP BY 1, 2
