-- Lowest hourly flow per meter and night (01:00 to 04:59).
SELECT feed, headend_meter_id, CAST(reading_datetime AS DATE) AS night, min(consumption) AS min_flow,
       CAST(count(DISTINCT reading_datetime) AS INTEGER) AS night_hours
FROM {{union_feeds}} h WHERE hour(reading_datetime) BETWEEN 1 AND 4
GROUP BY 1, 2, 3
