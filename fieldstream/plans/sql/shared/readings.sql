-- The readings with NaN and the infinities turned into null.
readings AS (
    SELECT station_id, date_time,
           CASE WHEN isfinite(COLUMNS(* EXCLUDE (station_id, date_time)))
                THEN COLUMNS(* EXCLUDE (station_id, date_time)) END,
           date_time::DATE AS day, date_trunc('hour', date_time) AS hour_start,
           date_trunc('week', date_time)::DATE AS week_start
    FROM station_registers
)
