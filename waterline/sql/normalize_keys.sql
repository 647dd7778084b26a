-- Equipment numbers with leading zeros removed.
SELECT equipmentnumber, ltrim(equipmentnumber, '0') AS meter_id
FROM (SELECT equipmentnumber FROM devices UNION SELECT equipmentnumber FROM contracts)
