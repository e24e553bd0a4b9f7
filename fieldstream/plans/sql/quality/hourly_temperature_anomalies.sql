WITH $readings,
usual AS (
    SELECT station_id, avg(temperature) AS station_mean, stddev_samp(temperature) AS station_stddev
    FROM readings GROUP BY ALL HAVING count(DISTINCT temperature) > 1
),
hours AS (SELECT station_id, hour_start, avg(temperature) AS avg_temp FROM readings GROUP BY ALL)
SELECT *, CASE WHEN avg_temp > station_mean THEN 'high' ELSE 'low' END AS direction
FROM hours JOIN usual USING (station_id)
WHERE abs(avg_temp - station_mean) > 2 * station_stddev
