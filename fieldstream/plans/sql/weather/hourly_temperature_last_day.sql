WITH $readings
SELECT station_id, hour_start AS bucket, avg(temperature) AS avg_temp
FROM readings WHERE date_time >= TIMESTAMPTZ '2024-12-31 00:00:00+00' GROUP BY ALL
