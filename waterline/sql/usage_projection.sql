-- Usage projected to the next read from eligible projection reads (districts D01, D02).
WITH e AS (SELECT * FROM {{eligible_projection}} x),
l AS (
  SELECT meter_id, business_partner_number, connection_contract_number, max(meter_reading_time) AS last_read_time
  FROM e GROUP BY 1, 2, 3
), r AS (
  SELECT e.*, n.next_read_date FROM e JOIN {{next_read}} n ON n.meter_reading_unit = e.meter_reading_unit
  WHERE e.meter_reading_time > TIMESTAMP '2022-12-01 00:00:00'
), b AS (
  SELECT meter_id, register, business_partner_number, connection_contract_number, next_read_date,
         CASE WHEN CAST(trunc(epoch(max(meter_reading_time) - min(meter_reading_time)) / 86400) AS BIGINT) <> 0
              THEN CAST(sum(consumption_gl) AS DOUBLE)
                   / CAST(trunc(epoch(max(meter_reading_time) - min(meter_reading_time)) / 86400) AS BIGINT) END AS rate
  FROM r GROUP BY 1, 2, 3, 4, 5
), u AS (
  SELECT l.meter_id, l.business_partner_number, l.connection_contract_number, l.last_read_time,
         sum(d.consumption) AS usage, max(d.reading_datetime) AS last_reading_datetime
  FROM l JOIN {{combined_daily}} d
    ON ltrim(d.equipmentnumber, '0') = l.meter_id AND d.businesspartnernumber = l.business_partner_number
   AND CAST(d.contractaccount AS VARCHAR) = l.connection_contract_number
   AND d.reading_datetime > l.last_read_time
  GROUP BY 1, 2, 3, 4
), p AS (
  SELECT DISTINCT business_partner_number, connection_contract_number, premise_id FROM connection_contracts
), j AS (
  SELECT u.*, b.next_read_date, b.rate, p.premise_id,
         CAST(trunc(epoch(CAST(b.next_read_date AS TIMESTAMP) - u.last_reading_datetime) / 86400) AS INTEGER) AS days
  FROM u
  JOIN b ON b.meter_id = u.meter_id AND b.business_partner_number = u.business_partner_number
        AND b.connection_contract_number = u.connection_contract_number
  JOIN p ON p.business_partner_number = u.business_partner_number
        AND p.connection_contract_number = u.connection_contract_number
)
SELECT DISTINCT business_partner_number, premise_id, connection_contract_number, meter_id,
       CAST(last_read_time AS DATE) AS service_period_start, next_read_date AS service_period_end,
       usage::DECIMAL(18,2) AS curr_read_consumption, CAST(last_reading_datetime AS DATE) AS curr_read_date,
       round(rate::DECIMAL(38,6), 2)::DECIMAL(18,2) AS per_day_consumption, days AS days_to_next_read,
       (usage + round((days * rate)::DECIMAL(38,6), 2))::DECIMAL(18,2) AS projected_consumption
FROM j
