WITH $report_lines
SELECT station_id, wall_clock::DATE AS local_day, min(temperature) AS tmin, avg(temperature) AS tmed,
       max(temperature) AS tmax, sum(precipitation) AS precip, avg(radiation) AS radiation, sum(eto) AS evapotrans
FROM reported WHERE copy_no = 1 GROUP BY 1, 2
