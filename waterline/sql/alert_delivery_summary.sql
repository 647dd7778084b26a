-- Delivery outcomes per alert type and day from the audit log.
WITH s AS (
  SELECT event_type, CAST(created_at AS DATE) AS sent_date,
         CASE WHEN regexp_matches(event_result_info1, '^\(POST .*\) [0-9]+$')
              THEN CAST(regexp_extract(event_result_info1, '([0-9]+)$', 1) AS BIGINT) END AS status
  FROM alerts_audit
)
SELECT event_type, sent_date, count(*) AS attempts,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS delivered,
       count(*) FILTER (WHERE status IS NOT NULL AND NOT status BETWEEN 200 AND 299) AS rejected,
       count(*) FILTER (WHERE status IS NULL) AS transport_errors
FROM s GROUP BY 1, 2
