WITH r AS MATERIALIZED {{metered_readings}},
spans AS (
  SELECT a.feed, a.meter_id, a.prev, a.ts,
         (a.v - a.pv + CASE WHEN a.pv >= 900000 AND a.v < 100000 THEN 1000000 ELSE 0 END)::DOUBLE AS used
  FROM (SELECT *, lag(ts) OVER w AS prev, lag(v) OVER w AS pv FROM r WINDOW w AS (PARTITION BY feed, meter_id ORDER BY ts)) a
  WHERE a.prev IS NOT NULL AND a.ts - a.prev <= INTERVAL 72 HOUR),
hours AS (
  SELECT *, unnest(generate_series(date_trunc('hour', prev), ts - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h FROM spans),
summed AS (
  SELECT feed, meter_id, h AS hour_start,
         sum(used * epoch(least(ts, h + INTERVAL 1 HOUR) - greatest(prev, h)) / epoch(ts - prev)) AS consumption
  FROM hours GROUP BY ALL)
SELECT s.*, NOT (EXISTS (FROM r WHERE r.feed = s.feed AND r.meter_id = s.meter_id AND r.ts = s.hour_start)
             AND EXISTS (FROM r WHERE r.feed = s.feed AND r.meter_id = s.meter_id AND r.ts = s.hour_start + INTERVAL 1 HOUR)) AS estimated
FROM summed s
