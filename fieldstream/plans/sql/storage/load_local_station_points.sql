WITH $entries,
points AS (
    SELECT payload_id, entry_pos,
           CASE WHEN regexp_full_match(entry ->> 'identificador', '[+-]?\d+')
                THEN try_cast(entry ->> 'identificador' AS BIGINT) END AS local_id,
           entry ->> 'nombre' AS station_name,
           CASE WHEN regexp_full_match(entry ->> 'geometry', ' *(?i:point) *\( *' || $decimal || ' +' || $decimal
               || ' *\) *')
                THEN regexp_extract_all(entry ->> 'geometry', $decimal) END AS numbers
    FROM entries WHERE kind = 'local_stations'
)
SELECT * EXCLUDE (numbers), numbers[1]::DOUBLE AS longitude, numbers[2]::DOUBLE AS latitude,
       CASE WHEN numbers IS NULL THEN 'bad_point'
            WHEN abs(longitude) > 180 OR abs(latitude) > 90 THEN 'out_of_range'
            WHEN local_id IS NULL THEN 'no_id' ELSE 'loaded' END AS outcome
FROM points
