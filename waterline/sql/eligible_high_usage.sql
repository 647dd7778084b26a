-- Periodic reads of active WV meters whose endpoint type is in the AMI group.
SELECT b.meter_id, b.installation, b.register, m.business_partner_number, m.connection_contract_number,
       b.meter_reading_time, b.meter_reading_unit, b.consumption_gl
FROM billing_reads b
JOIN meters m ON m.meter_id = b.meter_id AND m.installation = b.installation AND m.register = b.register
WHERE m.isactive = 'Yes' AND m.region = 'WV' AND b.meter_reading_reason = '01'
  AND EXISTS (SELECT 1 FROM endpoint_types e WHERE e.id = m.end_point_type_1 AND e.endpoint_group = 'AMI')
