-- Billing baseline over reads after 2022-12-01 of units with a next read; z = 2.5.
WITH r AS (
  SELECT e.*, n.next_read_date FROM {{eligible_high_usage}} e
  JOIN {{next_read}} n ON n.meter_reading_unit = e.meter_reading_unit
  WHERE e.meter_reading_time > TIMESTAMP '2022-12-01 00:00:00'
), g AS (
  SELECT meter_id, register, business_partner_number, connection_contract_number, next_read_date,
         sum(consumption_gl) AS total, sum(consumption_gl) / count(consumption_gl) AS mean,
         stddev_pop(consumption_gl) AS sd, min(meter_reading_time) AS start_date,
         max(meter_reading_time) AS end_date
  FROM r GROUP BY 1, 2, 3, 4, 5
)
SELECT meter_id, register, business_partner_number, connection_contract_number, next_read_date,
       total::DECIMAL(38,3) AS total_consumption,
       round(mean::DECIMAL(38,6), 2)::DECIMAL(18,2) AS avg_consumption,
       round(sd::DECIMAL(38,6), 2)::DECIMAL(18,2) AS std_dev_consumption,
       round((mean + 2.5 * sd)::DECIMAL(38,6), 2)::DECIMAL(18,2) AS high_usage_limit,
       CAST(CAST(trunc(epoch(end_date - start_date) / 86400) AS BIGINT) AS INTEGER) AS total_days,
       CASE WHEN CAST(trunc(epoch(end_date - start_date) / 86400) AS BIGINT) <> 0
            THEN CAST(total AS DOUBLE) / CAST(trunc(epoch(end_date - start_date) / 86400) AS BIGINT) END AS per_day_consumption,
       start_date, end_date
FROM g
