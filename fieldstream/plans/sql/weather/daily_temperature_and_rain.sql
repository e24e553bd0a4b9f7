WITH $readings
SELECT station_id, day, avg(temperature) AS avg_temp, sum(precipitation) AS total_precip
FROM readings WHERE $first_ten_days GROUP BY ALL
