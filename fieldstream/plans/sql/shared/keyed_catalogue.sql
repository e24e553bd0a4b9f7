-- Every catalogue row with the key of its object.
keyed_catalogue AS (
    SELECT area_id, product_id, date_time, image_etag,
           area_name || '/' || product_name || '/' || date_time::DATE || '.tif' AS object_key
    FROM satellite_images LEFT JOIN areas USING (area_id) LEFT JOIN area_products USING (area_id, product_id)
)
