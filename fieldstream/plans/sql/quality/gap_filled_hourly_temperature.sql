WITH $readings,
observed AS (
    SELECT station_id, hour_start, avg(temperature) AS temperature
        FROM readings WHERE temperature IS NOT NULL GROUP BY ALL
),
gaps AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER in_order) AS hours,
           lead(temperature) OVER in_order AS next_temperature
    FROM observed WINDOW in_order AS (PARTITION BY station_id ORDER BY hour_start)
)
SELECT *, false AS filled FROM observed
UNION ALL
SELECT station_id, hour_start + to_hours(step), (temperature * (hours - step) + next_temperature * step) / hours, true
FROM (SELECT *, unnest(range(1, hours)) AS step FROM gaps WHERE hours <= 7)
