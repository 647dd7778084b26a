-- Usage since the last bill above both the statistical limit and 3000.
SELECT DISTINCT u.business_partner_number AS businesspartnernumber,
       u.connection_contract_number AS contractaccount, u.meter_id AS equipmentnumber, u.last_read_time,
       u.usage::DECIMAL(18,2) AS current_usage, b.high_usage_limit
FROM {{period_usage}} u
JOIN {{usage_baseline}} b
  ON b.meter_id = u.meter_id AND b.business_partner_number = u.business_partner_number
 AND b.connection_contract_number = u.connection_contract_number
WHERE u.usage > b.high_usage_limit AND u.usage > 3000
