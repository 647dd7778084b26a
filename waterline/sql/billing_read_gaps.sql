-- Active meters with no billed read in the last 45 days before 2024-03-01, or never read.
WITH a AS (SELECT DISTINCT meter_id, installation, register FROM meters WHERE isactive = 'Yes'),
l AS (SELECT meter_id, installation, register, max(meter_reading_time) AS t FROM billing_reads GROUP BY 1, 2, 3),
j AS (
  SELECT a.*, l.t AS last_read_time,
         CAST(trunc(epoch(TIMESTAMP '2024-03-01 00:00:00' - l.t) / 86400) AS INTEGER) AS days_since
  FROM a LEFT JOIN l USING (meter_id, installation, register)
)
SELECT * FROM j WHERE last_read_time IS NULL OR days_since > 45
