WITH $readings
SELECT station_id, week_start, sum(precipitation) AS total_precip
FROM readings
WHERE date_time BETWEEN TIMESTAMPTZ '2024-10-01 00:00:00+00' AND TIMESTAMPTZ '2024-10-31 23:59:59+00'
GROUP BY ALL
