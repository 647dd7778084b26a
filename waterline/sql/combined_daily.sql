-- Both feeds' daily rows.
SELECT * FROM {{daily_reads_a}} UNION ALL SELECT * FROM {{daily_reads_b}}
