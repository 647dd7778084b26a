-- Accounts whose every hourly consumption after 2024-02-29 00:00 exceeds 5.
SELECT businesspartnernumber, CAST(contractaccount AS VARCHAR) AS contractaccount
FROM {{union_feeds}} h
WHERE reading_datetime > TIMESTAMP '2024-02-29 00:00:00'
GROUP BY businesspartnernumber, contractaccount
HAVING min(consumption) > 5
