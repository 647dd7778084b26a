-- Accounts alerted on three or more distinct days per alert type.
SELECT businesspartnernumber, contractaccount, event_type,
       CAST(count(DISTINCT CAST(created_at AS DATE)) AS INTEGER) AS alert_days,
       min(CAST(created_at AS DATE)) AS first_day, max(CAST(created_at AS DATE)) AS last_day, count(*) AS attempts
FROM alerts_audit GROUP BY 1, 2, 3 HAVING count(DISTINCT CAST(created_at AS DATE)) >= 3
