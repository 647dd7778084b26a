-- Daily consumption after the last billed read, per meter and account.
SELECT l.meter_id, l.business_partner_number, l.connection_contract_number, l.last_read_time,
       sum(d.consumption)::DECIMAL(38,2) AS usage, max(d.reading_datetime) AS last_reading_datetime
FROM {{last_billed_read}} l
JOIN {{combined_daily}} d
  ON ltrim(d.equipmentnumber, '0') = l.meter_id AND d.businesspartnernumber = l.business_partner_number
 AND CAST(d.contractaccount AS VARCHAR) = l.connection_contract_number
 AND d.reading_datetime > l.last_read_time
GROUP BY 1, 2, 3, 4
