SELECT area_id, product_id, lower(replace(image_etag, '"', '')) AS etag, count(*) AS copies,
       min(date_time) AS first_time, max(date_time) AS last_time
FROM satellite_images GROUP BY ALL HAVING copies > 1
