WITH $readings,
islands AS (
    SELECT station_id, date_time, temperature,
           row_number() OVER (PARTITION BY station_id ORDER BY date_time)
               - row_number() OVER (PARTITION BY station_id, temperature ORDER BY date_time) AS island
    FROM readings
)
SELECT station_id, min(date_time) AS run_start, max(date_time) AS run_end, count(*) AS readings, temperature
FROM islands WHERE temperature IS NOT NULL
GROUP BY station_id, temperature, island
HAVING count(*) >= 8 AND run_end >= run_start + INTERVAL 2 HOURS
