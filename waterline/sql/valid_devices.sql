-- Devices installed on 2024-03-01 and whether their register is valid then.
SELECT *, coalesce(registervaliditystartdate <= DATE '2024-03-01' AND registervalidityenddate >= DATE '2024-03-01', false)
          AS register_valid
FROM devices
WHERE devicevaliditystartdate <= DATE '2024-03-01' AND devicevalidityenddate >= DATE '2024-03-01'
