SELECT station_id, station_name, latitude, longitude, altitude, stratum,
       count(date_time) AS readings, min(date_time) AS first_reading, max(date_time) AS last_reading
FROM stations LEFT JOIN station_registers USING (station_id)
GROUP BY ALL
