WITH lookups AS (
    SELECT image_date, 'gran_sulmerú/ndvi/' || image_date || '.tif' AS object_key,
           CASE WHEN year(image_date) < 2025 THEN 'cold' ELSE 'hot' END AS tier
    FROM (VALUES (DATE '2024-12-31'), (DATE '2025-01-01'), (DATE '2025-01-02')) AS days (image_date)
)
SELECT image_date, object_key, tier, file_bytes IS NOT NULL AS found,
       CASE WHEN found THEN replace(object_key, '/', '_') END AS file_name,
       octet_length(file_bytes) AS size_bytes, md5(file_bytes) AS content_md5
FROM lookups LEFT JOIN image_objects USING (object_key, tier)
