WITH $readings
SELECT station_id, week_start, stratum, sum(precipitation) AS total_precip,
       count(*) FILTER (precipitation > 0) AS wet_readings
FROM readings LEFT JOIN stations USING (station_id) GROUP BY 1, 2, 3
