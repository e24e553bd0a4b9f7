WITH links (child_table, parent_table) AS (
    VALUES ('station_registers', 'stations'), ('station_polls', 'stations'), ('parcels', 'stations'),
           ('area_products', 'areas'), ('satellite_images', 'areas'), ('parcels', 'areas'),
           ('satellite_images', 'area_products'), ('field_records', 'parcels')
),
pointers (child_table, parent_table, ids) AS (
    SELECT 'station_registers', 'stations', [station_id] FROM station_registers
    UNION ALL SELECT 'station_polls', 'stations', [station_id] FROM station_polls
    UNION ALL SELECT 'parcels', 'stations', [station_id] FROM parcels WHERE station_id IS NOT NULL
    UNION ALL SELECT 'area_products', 'areas', [area_id] FROM area_products
    UNION ALL SELECT 'satellite_images', 'areas', [area_id] FROM satellite_images
    UNION ALL SELECT 'parcels', 'areas', [area_id] FROM parcels
    UNION ALL SELECT 'satellite_images', 'area_products', [area_id, product_id] FROM satellite_images
    UNION ALL SELECT 'field_records', 'parcels', [parcel_id] FROM field_records WHERE parcel_id IS NOT NULL
),
parents (parent_table, ids, found) AS (
    SELECT 'stations', [station_id], true FROM stations
    UNION ALL SELECT 'areas', [area_id], true FROM areas
    UNION ALL SELECT 'area_products', [area_id, product_id], true FROM area_products
    UNION ALL SELECT 'parcels', [parcel_id], true FROM parcels
)
SELECT child_table, parent_table, count(ids) AS checked_rows, count(ids) FILTER (found IS NULL) AS orphan_rows,
       count(DISTINCT ids) FILTER (found IS NULL) AS missing_keys
FROM links LEFT JOIN pointers USING (child_table, parent_table) LEFT JOIN parents USING (parent_table, ids)
GROUP BY 1, 2
