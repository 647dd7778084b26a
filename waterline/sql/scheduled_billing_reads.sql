WITH today AS (SELECT DATE '2024-03-01' AS day),
slots AS (
  SELECT DISTINCT m.meter_id, m.installation, m.register, s.scheduledmeterreadingdate AS scheduled_date
  FROM meters m JOIN billing_reads b USING (meter_id, installation, register)
  JOIN read_schedule s ON s.meterreadingunit = b.meter_reading_unit
  WHERE m.isactive = 'Yes' AND s.scheduledmeterreadingdate BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'),
occupied AS (
  SELECT c.equipmentnumber, c.register FROM contracts c, today
  WHERE day BETWEEN c.devicevaliditystartdate AND c.devicevalidityenddate AND day BETWEEN c.utilitiesmoveindate AND c.utilitiesmoveoutdate),
installed AS (
  SELECT d.*, coalesce(day BETWEEN d.registervaliditystartdate AND d.registervalidityenddate, false) AS register_valid
  FROM devices d SEMI JOIN occupied o USING (equipmentnumber, register), today WHERE day BETWEEN d.devicevaliditystartdate AND d.devicevalidityenddate),
reads AS (
  SELECT 'A' AS feed, r.meter_id AS head, r.reading_datetime AS ts, r.reading_value AS v, d.equipmentnumber, d.installation, d.register
  FROM feed_a r JOIN installed d ON d.devicelocation = r.customer_id::VARCHAR WHERE d.devicelocation IN (SELECT functionallocation FROM locations)
  UNION ALL
  SELECT 'B', r.meter_id, r.read_date_time, r.reading, d.equipmentnumber, d.installation, d.register
  FROM feed_b r JOIN installations i ON i.utilitiespremise = r.account_id::VARCHAR AND i.division <> 'SW'
  JOIN installed d ON d.installation = i.utilitiesinstallation AND d.register_valid),
ranked AS (
  SELECT s.*, r.feed, r.head, r.ts, r.v, row_number() OVER (PARTITION BY s.meter_id, s.installation, s.register, s.scheduled_date, r.feed, r.head ORDER BY r.ts DESC, r.v DESC) AS n
  FROM slots s LEFT JOIN reads r ON ltrim(r.equipmentnumber, '0') = s.meter_id AND r.installation = s.installation AND r.register = s.register
    AND r.ts::DATE = s.scheduled_date AND r.v IS NOT NULL)
SELECT meter_id, installation, register, scheduled_date, feed, head AS headend_meter_id, ts AS reading_datetime, v AS reading_value FROM ranked WHERE n = 1
