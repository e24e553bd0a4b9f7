WITH $objects
SELECT object_key, tier, octet_length(file_bytes) AS size_bytes
FROM objects WHERE image_date IS NOT NULL AND size_bytes > 0
