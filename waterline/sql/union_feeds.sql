-- Both feeds' hourly rows.
SELECT * FROM {{hourly_reads_a}} UNION ALL SELECT * FROM {{hourly_reads_b}}
