-- Billed consumption per account and month.
SELECT m.business_partner_number, m.connection_contract_number,
       CAST(date_trunc('month', b.meter_reading_time) AS DATE) AS bill_month,
       sum(b.consumption_gl)::DECIMAL(38,3) AS billed, count(*) AS reads
FROM billing_reads b
JOIN meters m ON m.meter_id = b.meter_id AND m.installation = b.installation AND m.register = b.register
GROUP BY 1, 2, 3
