WITH wet AS (
    SELECT station_id, date_time, precipitation,
           date_time > lag(date_time) OVER (PARTITION BY station_id
               ORDER BY date_time) + INTERVAL 60 MINUTES AS after_gap
    FROM station_registers WHERE isfinite(precipitation) AND precipitation > 0
),
numbered AS (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY station_id ORDER BY date_time) AS event FROM wet)
SELECT station_id, min(date_time) AS event_start, max(date_time) AS event_end, count(*) AS wet_readings,
       sum(precipitation) AS total_precip, max(precipitation) AS peak_precip
FROM numbered GROUP BY station_id, event
