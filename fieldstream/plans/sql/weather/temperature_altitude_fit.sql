WITH points AS (
    SELECT station_id, date_time::DATE AS day, altitude / 1000 AS km, avg(temperature) AS mean_temp
    FROM station_registers JOIN stations USING (station_id) WHERE temperature BETWEEN -10 AND 50 GROUP BY ALL
)
SELECT day, count(*) AS station_count,
       CASE WHEN count(DISTINCT km) > 1 THEN regr_slope(mean_temp, km) END AS degrees_per_km,
       CASE WHEN count(DISTINCT km) > 1 THEN regr_intercept(mean_temp, km) END AS sea_level_temp
FROM points GROUP BY day
