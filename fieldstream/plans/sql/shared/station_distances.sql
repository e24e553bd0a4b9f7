-- The distance between every two stations with a valid position.
placed AS (SELECT * FROM stations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
station_distances AS (
    SELECT a.station_id, b.station_id AS other_id, $distance_from_a_to_b AS km
    FROM placed a JOIN placed b ON a.station_id != b.station_id
)
