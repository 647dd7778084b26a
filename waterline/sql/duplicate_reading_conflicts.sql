-- Meter times reported with at least two different register values.
SELECT feed, meter_id, reading_datetime, CAST(count(DISTINCT reading_value) AS INTEGER) AS distinct_values,
       min(reading_value) AS min_value, max(reading_value) AS max_value, count(*) AS row_count
FROM {{raw_readings}} x GROUP BY 1, 2, 3 HAVING count(DISTINCT reading_value) >= 2
