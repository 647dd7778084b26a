-- Latest eligible billed read per meter and account.
SELECT meter_id, business_partner_number, connection_contract_number, max(meter_reading_time) AS last_read_time
FROM {{eligible_high_usage}} e GROUP BY 1, 2, 3
