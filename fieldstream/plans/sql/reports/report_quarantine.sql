WITH $report_lines
SELECT file_name, line_no, estacion, fecha, date_time IS NULL AS bad_time, station_id IS NULL AS unknown_station
FROM report_lines WHERE bad_time OR unknown_station
