$polls,
-- The successful polls as the consumer sees them: their measures, and the reason to reject them.
message_cells AS (
    SELECT poll_id, list_transform(
        ['temperatura', 'radiacion', 'humedad_relativa', 'precipitacion', 'velocidad_viento', 'mojadura',
         'direccion_viento', 'indice_calor'],
        lambda name: CASE WHEN json_exists(doc, '/lecturas/' || name) THEN doc ->> ('/lecturas/' || name) ELSE '0' END
    ) AS cells,
    list_transform(cells, lambda cell: CASE WHEN regexp_full_match(cell, $decimal) AND isfinite(try_cast(cell
        AS DOUBLE))
                                            THEN try_cast(cell AS DOUBLE) END) AS measures
    FROM polls
),
messages AS (
    SELECT polls.*, measures[1] AS temperature, measures[2] AS radiation, measures[3] AS relative_humidity,
           measures[4] AS precipitation, measures[5] AS wind_speed, measures[6] AS wetness,
           measures[7] AS wind_direction, measures[8] AS heat_index,
           CASE WHEN doc IS NULL THEN 'bad_json'
                WHEN date_time IS NULL THEN 'bad_time'
                WHEN json_type(doc, 'lecturas') != 'OBJECT' THEN 'bad_readings'
                WHEN list_count(measures) < 8 THEN 'bad_measure'
                WHEN station_id NOT IN (SELECT station_id FROM stations) THEN 'unknown_station' END AS reason
    FROM polls JOIN message_cells USING (poll_id)
    WHERE status = 200
)
