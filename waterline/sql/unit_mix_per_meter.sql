-- Feed A meters reporting in two or more units after trimming and upper-casing.
SELECT meter_id, array_to_string(list_sort(list_distinct(list(upper(trim(unit_of_measure))))), ',') AS units,
       count(*) AS row_count
FROM feed_a WHERE unit_of_measure IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT upper(trim(unit_of_measure))) >= 2
