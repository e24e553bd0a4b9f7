WITH $readings
SELECT station_id, day, count(*) AS readings, avg(temperature) AS avg_temp, min(temperature) AS min_temp,
       max(temperature) AS max_temp, max(wind_speed) AS max_wind_speed, sum(precipitation) AS total_precip
FROM readings GROUP BY 1, 2
