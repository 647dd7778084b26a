-- Daily consumption rows of feed B: end 2024-03-01, lookback 62 days, run date 2024-03-01.
WITH r AS (
  SELECT DISTINCT meter_id, CAST(account_id AS VARCHAR) AS utilities_premise,
         read_date_time AS reading_datetime, reading AS reading_value
  FROM feed_b
  WHERE read_date_time BETWEEN TIMESTAMP '2023-12-30 00:00:00' AND TIMESTAMP '2024-03-01 00:00:00'
), last_time AS (
  SELECT meter_id, CAST(reading_datetime AS DATE) AS day, max(reading_datetime) AS t
  FROM r GROUP BY 1, 2
), l AS (
  SELECT r.* FROM r JOIN last_time m
    ON m.meter_id = r.meter_id AND m.t = r.reading_datetime
), d AS (
  SELECT *,
    round(reading_value - lag(reading_value) OVER w, 2) AS c,
    date_diff('second', lag(reading_datetime) OVER w, reading_datetime) AS i
  FROM l
  WINDOW w AS (PARTITION BY meter_id ORDER BY reading_datetime, reading_value NULLS FIRST,
               utilities_premise NULLS FIRST)
), p AS (
  SELECT * FROM d
  WHERE coalesce(i, 0) = 86400 AND reading_datetime >= TIMESTAMP '2023-02-01 00:00:00'
), ins AS (
  SELECT * FROM installations WHERE division <> 'SW'
), dev AS (
  SELECT * FROM devices
  WHERE devicevaliditystartdate <= DATE '2024-03-01' AND devicevalidityenddate >= DATE '2024-03-01'
    AND registervaliditystartdate <= DATE '2024-03-01' AND registervalidityenddate >= DATE '2024-03-01'
), con AS (
  SELECT * FROM contracts
  WHERE devicevaliditystartdate <= DATE '2024-03-01' AND devicevalidityenddate >= DATE '2024-03-01'
    AND utilitiesmoveindate <= DATE '2024-03-01' AND utilitiesmoveoutdate >= DATE '2024-03-01'
)
SELECT DISTINCT
  p.meter_id AS headend_meter_id, con.devicelocation AS functionallocation, p.reading_datetime,
  'GMT' AS timezone, coalesce(p.reading_value, 0)::DECIMAL(18,3) AS reading_value, '' AS unit_of_measure,
  coalesce(p.c, 0)::DECIMAL(18,2) AS consumption, coalesce(p.i, 0)::INTEGER AS read_interval,
  dev.equipmentnumber, dev.installation, dev.register, dev.logicalregisternumber,
  con.businesspartnernumber, con.contractaccount, con.utilitiescontract, con.regionalstructuregrouping,
  p.utilities_premise, 'B' AS feed
FROM p
JOIN ins ON ins.utilitiespremise = p.utilities_premise
JOIN dev ON dev.installation = ins.utilitiesinstallation
JOIN con ON con.equipmentnumber = dev.equipmentnumber AND con.register = dev.register
