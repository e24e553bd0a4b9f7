WITH $readings
SELECT hour_start, station_id, avg(temperature) AS avg_temp FROM readings WHERE $first_ten_days GROUP BY ALL
