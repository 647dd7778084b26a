WITH o AS (
  SELECT DISTINCT equipmentnumber, register, businesspartnernumber, contractaccount, utilitiesmoveindate, utilitiesmoveoutdate FROM contracts
  WHERE utilitiesmoveoutdate BETWEEN DATE '2024-01-01' AND DATE '2024-02-29' AND utilitiesmoveoutdate >= utilitiesmoveindate),
billed AS (
  SELECT o.*, (SELECT max(b.meter_reading_time) FROM billing_reads b WHERE b.meter_reading_reason = '01' AND b.register = o.register
               AND b.meter_id = ltrim(o.equipmentnumber, '0') AND b.meter_reading_time::DATE BETWEEN o.utilitiesmoveindate AND o.utilitiesmoveoutdate) AS last_billed_time
  FROM o),
r AS (
  SELECT b.*, e.feed, e.headend_meter_id, e.reading_datetime AS ts, max(e.reading_value) AS v
  FROM billed b JOIN {{enrich_as_of_reading}} e USING (equipmentnumber, register, businesspartnernumber, contractaccount)
  WHERE e.reading_datetime::DATE BETWEEN b.utilitiesmoveindate AND b.utilitiesmoveoutdate AND e.reading_datetime >= '2023-02-01' AND e.reading_value IS NOT NULL
  GROUP BY ALL),
m AS (
  SELECT equipmentnumber, register, businesspartnernumber, contractaccount, utilitiesmoveindate, utilitiesmoveoutdate, feed, headend_meter_id,
    coalesce(max(ts) FILTER (ts <= last_billed_time), min(ts)) AS opening_time,
    coalesce(arg_max(v, ts) FILTER (ts <= last_billed_time), arg_min(v, ts)) AS opening_value, max(ts) AS closing_time, arg_max(v, ts) AS closing_value
  FROM r GROUP BY ALL)
SELECT b.*, m.feed, m.headend_meter_id, m.opening_time, m.opening_value, m.closing_time, m.closing_value,
  closing_value - opening_value + CASE WHEN opening_value >= 900000 AND closing_value < 100000 THEN 1000000 ELSE 0 END AS final_usage
FROM billed b LEFT JOIN m ON b.equipmentnumber = m.equipmentnumber AND b.register = m.register AND b.businesspartnernumber = m.businesspartnernumber
  AND b.contractaccount = m.contractaccount AND b.utilitiesmoveindate = m.utilitiesmoveindate AND b.utilitiesmoveoutdate = m.utilitiesmoveoutdate
