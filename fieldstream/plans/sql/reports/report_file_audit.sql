WITH $report_lines,
judged AS (
    SELECT file_name,
           CASE WHEN date_time IS NULL THEN 'bad_time'
                WHEN station_id IS NULL THEN 'unknown_station'
                WHEN is_stored THEN 'already_stored'
                WHEN row_number() OVER (PARTITION BY station_id, date_time ORDER BY file_name, line_no) > 1
                THEN 'repeated' ELSE 'inserted' END AS fate
    FROM report_lines
    LEFT JOIN (SELECT station_id, date_time, true AS is_stored FROM station_registers) USING (station_id, date_time)
)
SELECT file_name, count(*) AS total_rows, count(*) FILTER (fate = 'bad_time') AS bad_time,
       count(*) FILTER (fate = 'unknown_station') AS unknown_station,
       count(*) FILTER (fate = 'already_stored') AS already_stored,
       count(*) FILTER (fate = 'repeated') AS repeated, count(*) FILTER (fate = 'inserted') AS inserted
FROM judged GROUP BY file_name
