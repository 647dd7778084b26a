SELECT kind AS read_interval_type, headend_meter_id, functionallocation, reading_datetime, timezone, reading_value, unit_of_measure, consumption,
  read_interval, equipmentnumber, installation::VARCHAR AS installation, register, logicalregisternumber, businesspartnernumber,
  contractaccount::VARCHAR AS contractaccount, utilitiescontract::VARCHAR AS contract, regionalstructuregrouping AS district
FROM (SELECT 'HOURLY' AS kind, * FROM {{union_feeds}} UNION ALL SELECT 'DAILY', * FROM {{combined_daily}})
