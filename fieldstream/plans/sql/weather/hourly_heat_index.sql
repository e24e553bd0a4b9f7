WITH $readings
SELECT station_id, hour_start, avg(heat_index) AS avg_heat_index FROM readings WHERE $first_ten_days GROUP BY ALL
