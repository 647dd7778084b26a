WITH flow AS MATERIALIZED (SELECT businesspartnernumber AS p, contractaccount AS c, reading_datetime AS ts, consumption AS x FROM {{union_feeds}}),
nights AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-04', TIMESTAMP '2024-03-01', INTERVAL 1 DAY)) AS r),
rules AS (SELECT * FROM nights, (VALUES (24), (48), (72)) w(hours), (VALUES (2), (5), (10), (20)) f(flow)),
lows AS (SELECT r, hours, p, c, min(x) AS low FROM nights, (VALUES (24), (48), (72)) w(hours), flow
         WHERE ts > r - to_hours(hours) AND ts <= r GROUP BY ALL),
alerted AS (SELECT l.r, l.hours, flow, l.p, l.c FROM lows l, (VALUES (2), (5), (10), (20)) f(flow) WHERE low > flow)
SELECT u.r::DATE AS run_date, u.hours AS window_hours, u.flow AS minimum_flow, count(a.r) AS accounts, count(a.r) - count(b.r) AS new_accounts
FROM rules u LEFT JOIN alerted a ON a.r = u.r AND a.hours = u.hours AND a.flow = u.flow
LEFT JOIN alerted b ON b.r = a.r - INTERVAL 1 DAY AND b.hours = a.hours AND b.flow = a.flow AND b.p IS NOT DISTINCT FROM a.p AND b.c IS NOT DISTINCT FROM a.c
GROUP BY ALL
