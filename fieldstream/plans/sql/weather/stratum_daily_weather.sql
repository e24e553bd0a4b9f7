WITH $readings,
days AS (
    SELECT station_id, day, count(*) AS n, avg(temperature) AS mean_temp, sum(precipitation) AS rain
    FROM readings GROUP BY ALL
)
SELECT coalesce(stratum, 'unknown') AS stratum, day, count(*) AS station_count, sum(n)::BIGINT AS readings,
       avg(mean_temp) AS avg_temp, avg(rain) AS avg_precip
FROM days JOIN stations USING (station_id) GROUP BY 1, 2
