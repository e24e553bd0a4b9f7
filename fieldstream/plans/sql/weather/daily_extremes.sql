WITH $readings
SELECT station_id, day, max(temperature) AS max_temp, min(temperature) AS min_temp,
       max(wind_speed) AS max_wind_speed, min(radiation) AS min_radiation
FROM readings WHERE $first_ten_days GROUP BY ALL
