-- Hourly rows of the first feed, numbered per meter. Rows that tie in every sorted column may be numbered either way.
SELECT headend_meter_id, CAST(row_number() OVER (PARTITION BY headend_meter_id ORDER BY reading_datetime NULLS FIRST, register NULLS FIRST,
         equipmentnumber NULLS FIRST, businesspartnernumber NULLS FIRST, contractaccount NULLS FIRST) AS INTEGER) AS position,
       reading_datetime, register, equipmentnumber, businesspartnernumber, contractaccount, consumption
FROM {{hourly_reads_a}} h
