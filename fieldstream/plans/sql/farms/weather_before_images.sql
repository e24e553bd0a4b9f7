WITH $readings,
per_station AS (
    SELECT area_id, image.date_time, readings.station_id, avg(temperature) AS mean_temp, sum(precipitation) AS rain
    FROM (SELECT DISTINCT area_id, date_time FROM satellite_images) image
    JOIN (SELECT DISTINCT area_id, station_id FROM parcels WHERE active) used USING (area_id)
    JOIN readings ON readings.station_id = used.station_id
     AND readings.date_time >= image.date_time - INTERVAL 168 HOURS AND readings.date_time < image.date_time
    GROUP BY ALL
)
SELECT area_id, product_id, date_time, count(station_id) AS station_count, avg(mean_temp) AS avg_temp,
       avg(rain) AS avg_precip
FROM satellite_images LEFT JOIN per_station USING (area_id, date_time) GROUP BY ALL
