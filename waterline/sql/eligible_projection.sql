-- Periodic reads of active meters in districts D01, D02 with endpoint type 20 (joined on meter only).
SELECT b.meter_id, m.register, m.business_partner_number, m.connection_contract_number,
       b.meter_reading_time, b.meter_reading_unit, b.consumption_gl
FROM billing_reads b JOIN meters m ON m.meter_id = b.meter_id
WHERE m.isactive = 'Yes' AND m.district IN ('D01', 'D02') AND b.meter_reading_reason = '01'
  AND m.end_point_type_1 = '20'
