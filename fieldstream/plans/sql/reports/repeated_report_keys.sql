WITH $report_lines
SELECT station_id, date_time, copies, count(DISTINCT file_name) AS files,
       count(DISTINCT [temperature, radiation, relative_humidity, precipitation, wind_speed, wetness, wind_direction,
                       heat_index]) AS variants
FROM reported WHERE copies > 1 GROUP BY ALL
