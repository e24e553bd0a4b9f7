WITH $objects
SELECT area_name, product_name, tier, area_name || '_' || product_name || '_images_' || tier || '.zip' AS zip_name,
       count(*) AS members, sum(octet_length(file_bytes))::BIGINT AS total_bytes,
       min(image_date) AS first_date, max(image_date) AS last_date,
       md5(unhex(string_agg(hex(file_bytes), '' ORDER BY image_date))) AS content_md5
FROM objects WHERE image_date IS NOT NULL AND octet_length(file_bytes) > 0 GROUP BY 1, 2, 3
