WITH $readings,
paired AS (
    SELECT station_id, count(*) AS pairs,
           CASE WHEN count(DISTINCT temperature) > 1 AND count(DISTINCT relative_humidity) > 1
                THEN corr(temperature, relative_humidity) END AS correlation
    FROM readings WHERE temperature IS NOT NULL AND relative_humidity IS NOT NULL GROUP BY ALL
)
SELECT station_id, coalesce(pairs, 0) AS pairs, correlation
FROM (SELECT DISTINCT station_id FROM readings) LEFT JOIN paired USING (station_id)
