WITH $readings
SELECT station_id, hour_start, count(*) AS readings, avg(temperature) AS avg_temp
FROM readings WHERE hour_start + INTERVAL 3 HOURS <= (SELECT max(date_time) FROM station_registers)
GROUP BY 1, 2
