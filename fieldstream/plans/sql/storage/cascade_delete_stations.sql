SELECT station_id, count(*) FILTER (date_time >= TIMESTAMPTZ '2024-12-01 00:00:00+00') = 0 AS deleted,
       count(date_time) AS readings_before, CASE WHEN deleted THEN 0 ELSE readings_before END AS readings_after
FROM stations LEFT JOIN station_registers USING (station_id) GROUP BY station_id
