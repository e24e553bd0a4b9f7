-- Every object with the parts of its key; the date is null unless the key is well formed.
objects AS (
    SELECT *, split_part(object_key, '/', 1) AS area_name, split_part(object_key, '/', 2) AS product_name,
           CASE WHEN regexp_full_match(object_key, '[^/]+/[^/]+/\d{4}-\d\d-\d\d\.tif')
                THEN try_cast(split_part(object_key, '/', 3)[:10] AS DATE) END AS image_date
    FROM image_objects
)
