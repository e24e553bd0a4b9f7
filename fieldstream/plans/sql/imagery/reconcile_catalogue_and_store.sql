WITH $keyed_catalogue
SELECT area_id, product_id, date_time, object_key, tier,
       CASE WHEN tier IS NULL THEN 'missing_object'
            WHEN area_id IS NULL THEN 'uncatalogued'
            WHEN NOT regexp_full_match(replace(image_etag, '"', ''), '[0-9a-fA-F]{32}') THEN 'unverifiable'
            WHEN lower(replace(image_etag, '"', '')) = md5(file_bytes) THEN 'ok' ELSE 'content_differs' END AS finding
FROM keyed_catalogue FULL JOIN image_objects USING (object_key)
