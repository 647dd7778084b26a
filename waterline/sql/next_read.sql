-- Earliest scheduled read on or after 2024-03-01 per reading unit.
SELECT meterreadingunit AS meter_reading_unit, min(scheduledmeterreadingdate) AS next_read_date
FROM read_schedule WHERE scheduledmeterreadingdate >= DATE '2024-03-01'
GROUP BY meterreadingunit
