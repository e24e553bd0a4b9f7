WITH $keyed_catalogue
SELECT area_id, product_id, date_time, object_key, tier, file_bytes IS NOT NULL AS found,
       octet_length(file_bytes) AS size_bytes, md5(file_bytes) AS content_md5
FROM (SELECT *, CASE WHEN date_time::DATE < DATE '2025-01-01' THEN 'cold' ELSE 'hot' END AS tier FROM keyed_catalogue)
LEFT JOIN image_objects USING (object_key, tier)
