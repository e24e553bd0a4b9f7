SELECT area_id, product_id, count(*) AS images, list(image_etag ORDER BY date_time DESC) AS etags
FROM satellite_images
WHERE date_time BETWEEN TIMESTAMPTZ '2024-12-01 00:00:00+00' AND TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY 1, 2
