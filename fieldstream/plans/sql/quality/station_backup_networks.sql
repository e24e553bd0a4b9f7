WITH RECURSIVE $station_distances,
links AS (SELECT * FROM station_distances WHERE km <= 20),
reach (station_id, reached) AS (
    SELECT station_id, station_id FROM stations
    UNION
    SELECT reach.station_id, other_id FROM reach JOIN links ON links.station_id = reached
)
SELECT station_id, min(reached) AS network_id, count(*) AS network_size,
       (SELECT count(*) FROM links WHERE links.station_id = reach.station_id) AS neighbours
FROM reach GROUP BY station_id
