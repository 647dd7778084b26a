SELECT DISTINCT 'A' AS feed, r.meter_id AS headend_meter_id, NULL::VARCHAR AS utilities_premise, d.devicelocation AS functionallocation,
  r.reading_datetime, r.reading_value, d.equipmentnumber, d.installation, d.register, d.logicalregisternumber,
  c.businesspartnernumber, c.contractaccount, c.utilitiescontract, c.regionalstructuregrouping
FROM feed_a r
JOIN devices d ON d.devicelocation = r.customer_id::VARCHAR AND r.reading_datetime::DATE BETWEEN d.devicevaliditystartdate AND d.devicevalidityenddate
JOIN contracts c ON c.equipmentnumber = d.equipmentnumber AND c.register = d.register
  AND r.reading_datetime::DATE BETWEEN c.devicevaliditystartdate AND c.devicevalidityenddate
  AND r.reading_datetime::DATE BETWEEN c.utilitiesmoveindate AND c.utilitiesmoveoutdate
WHERE d.devicelocation IN (SELECT functionallocation FROM locations)
UNION ALL
SELECT DISTINCT 'B', r.meter_id, i.utilitiespremise, c.devicelocation, r.read_date_time, r.reading,
  d.equipmentnumber, d.installation, d.register, d.logicalregisternumber,
  c.businesspartnernumber, c.contractaccount, c.utilitiescontract, c.regionalstructuregrouping
FROM feed_b r
JOIN installations i ON i.utilitiespremise = r.account_id::VARCHAR AND i.division <> 'SW'
JOIN devices d ON d.installation = i.utilitiesinstallation AND r.read_date_time::DATE BETWEEN d.devicevaliditystartdate AND d.devicevalidityenddate
  AND r.read_date_time::DATE BETWEEN d.registervaliditystartdate AND d.registervalidityenddate
JOIN contracts c ON c.equipmentnumber = d.equipmentnumber AND c.register = d.register
  AND r.read_date_time::DATE BETWEEN c.devicevaliditystartdate AND c.devicevalidityenddate
  AND r.read_date_time::DATE BETWEEN c.utilitiesmoveindate AND c.utilitiesmoveoutdate
