WITH $report_lines,
$readings,
combined AS (
    SELECT station_id, date_time, temperature, precipitation, true AS is_added
    FROM reported ANTI JOIN station_registers USING (station_id, date_time) WHERE copy_no = 1
    UNION ALL
    SELECT station_id, date_time, temperature, precipitation, false FROM readings
)
SELECT station_id, date_time::DATE AS day, count(*) FILTER (is_added) AS added, count(*) AS readings,
       avg(temperature) AS avg_temp, sum(precipitation) AS total_precip
FROM combined GROUP BY 1, 2 HAVING added > 0
