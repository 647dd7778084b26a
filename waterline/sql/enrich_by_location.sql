-- Readings with every device at their location and its occupant, all valid on 2024-03-01.
SELECT DISTINCT a.meter_id, CAST(a.customer_id AS VARCHAR) AS functionallocation, a.reading_datetime, a.reading_value, d.equipmentnumber, d.installation,
       d.register, d.logicalregisternumber, c.businesspartnernumber, c.contractaccount, c.utilitiescontract, c.regionalstructuregrouping
FROM feed_a a JOIN devices d ON d.devicelocation = CAST(a.customer_id AS VARCHAR)
JOIN {{valid_contracts}} c ON c.equipmentnumber = d.equipmentnumber AND c.register = d.register
WHERE d.devicelocation IN (SELECT functionallocation FROM locations)
  AND DATE '2024-03-01' BETWEEN d.devicevaliditystartdate AND d.devicevalidityenddate
