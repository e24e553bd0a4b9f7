-- Every report row with its cells as numbers, and its station and time where they can be made out.
named_stations AS (
    SELECT * FROM stations QUALIFY row_number() OVER (PARTITION BY station_name ORDER BY entry_no DESC) = 1
),
wall_clock_lines AS (
    SELECT file_name, line_no, estacion, fecha,
           CASE WHEN regexp_full_match(fecha, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d')
                THEN try_strptime(fecha, '%Y-%m-%d %H:%M')
                WHEN regexp_full_match(fecha, '\d\d/\d\d/\d\d ([01]\d|2[0-3]):\d\d')
                THEN try_strptime(fecha[:6] || '20' || fecha[7:], '%d/%m/%Y %H:%M') END AS wall_clock,
           CASE WHEN regexp_full_match(trim(COLUMNS(* EXCLUDE (file_name, line_no, estacion, fecha)), ' '), $decimal)
                 AND isfinite(try_cast(COLUMNS(* EXCLUDE (file_name, line_no, estacion, fecha)) AS DOUBLE))
                THEN try_cast(COLUMNS(* EXCLUDE (file_name, line_no, estacion, fecha)) AS DOUBLE) END
    FROM report_rows
),
report_lines AS (
    SELECT file_name, line_no, estacion, fecha, station_id, wall_clock,
           timezone('America/Guatemala', wall_clock) AS date_time,
           temperatura AS temperature, radiacion AS radiation, humedad_relativa AS relative_humidity,
           precipitacion AS precipitation, velocidad_viento AS wind_speed, mojadura AS wetness,
           direccion_viento AS wind_direction, indice_calor AS heat_index, eto
    FROM wall_clock_lines LEFT JOIN named_stations ON estacion = station_name
),
reported AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, date_time ORDER BY file_name, line_no) AS copy_no,
           count(*) OVER (PARTITION BY station_id, date_time) AS copies
    FROM report_lines WHERE station_id IS NOT NULL AND date_time IS NOT NULL
)
