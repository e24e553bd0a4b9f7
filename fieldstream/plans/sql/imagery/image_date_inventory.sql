WITH $objects
SELECT tier, area_name, product_name, count(*) AS images, sum(octet_length(file_bytes))::BIGINT AS total_bytes,
       list(image_date ORDER BY image_date) AS image_dates
FROM objects WHERE image_date IS NOT NULL GROUP BY 1, 2, 3
