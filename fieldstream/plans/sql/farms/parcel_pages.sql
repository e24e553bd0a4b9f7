WITH ranked AS (
    SELECT parcel_id, area_id, count(*) OVER (PARTITION BY area_id) AS total,
           row_number() OVER (PARTITION BY area_id
               ORDER BY nullif(hectares, 'NaN') DESC NULLS LAST, parcel_id) - 1 AS ahead
    FROM parcels WHERE active
)
SELECT parcel_id, area_id, ahead // 20 + 1 AS page_no, (ahead % 20 + 1)::INTEGER AS page_pos,
       (total + 19) // 20 AS page_count
FROM ranked
