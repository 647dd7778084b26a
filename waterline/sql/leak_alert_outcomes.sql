WITH alerts AS (
  SELECT businesspartnernumber, contractaccount, created_at::DATE AS alert_date, min(created_at) AS alerted_at
  FROM alerts_audit
  WHERE event_type = 'leakAlert' AND try_cast(nullif(regexp_extract(event_result_info1, '^\(POST .*\) (\d+)$', 1), '') AS BIGINT) BETWEEN 200 AND 299
  GROUP BY ALL),
flow AS MATERIALIZED (
  SELECT DISTINCT businesspartnernumber, contractaccount::VARCHAR AS contractaccount, feed, headend_meter_id, reading_datetime, consumption
  FROM {{union_feeds}} SEMI JOIN alerts a USING (businesspartnernumber)),
stops AS (
  SELECT a.*, (SELECT min(f.reading_datetime) FROM flow f WHERE f.businesspartnernumber = a.businesspartnernumber
               AND f.contractaccount = a.contractaccount AND f.reading_datetime > a.alerted_at AND f.consumption <= 5) AS stopped_at
  FROM alerts a)
SELECT s.businesspartnernumber, s.contractaccount, s.alert_date, s.alerted_at, s.stopped_at,
       count(f.consumption) AS readings_running, coalesce(sum(f.consumption), 0) AS gallons_running
FROM stops s LEFT JOIN flow f ON f.businesspartnernumber = s.businesspartnernumber AND f.contractaccount = s.contractaccount
  AND f.reading_datetime > s.alerted_at AND (s.stopped_at IS NULL OR f.reading_datetime < s.stopped_at)
GROUP BY ALL
