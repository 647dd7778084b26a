-- The devices that followed each other at an installation's register.
SELECT installation, register, equipmentnumber, CAST(row_number() OVER w AS INTEGER) AS chain_position,
       first_value(equipmentnumber) OVER w AS first_equipment, lag(equipmentnumber) OVER w AS previous_equipment,
       CAST(devicevaliditystartdate - lag(devicevalidityenddate) OVER w - 1 AS INTEGER) AS gap_days
FROM devices WINDOW w AS (PARTITION BY installation, register ORDER BY devicevaliditystartdate, equipmentnumber)
