WITH rings AS (
    SELECT parcel_id, station_id,
           list_transform(string_split(outline, ','), lambda point: regexp_extract_all(point, $decimal)::DOUBLE[])
               AS ring
    FROM parcels
    WHERE active AND regexp_full_match(regexp_replace(outline, $decimal, 'n', 'g'), 'POLYGON\(\((n n, ){3,}n n\)\)')
),
centres AS (
    SELECT parcel_id, station_id, list_avg(list_transform(ring[2:], lambda point: point[1])) AS longitude,
           list_avg(list_transform(ring[2:], lambda point: point[2])) AS latitude
    FROM rings WHERE ring[1] = ring[-1]
)
SELECT parcel_id, b.station_id AS nearest_station_id, $distance_from_a_to_b AS distance_km,
       coalesce(a.station_id = b.station_id, false) AS is_assigned
FROM centres a JOIN stations b ON abs(b.latitude) <= 90 AND abs(b.longitude) <= 180
QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY distance_km, b.station_id) = 1
