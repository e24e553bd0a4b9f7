WITH limits (measure, lowest, highest) AS (
    VALUES ('temperature', -10, 50), ('radiation', 0, 1500), ('relative_humidity', 0, 100), ('precipitation', 0, 100),
           ('wind_speed', 0, 150), ('wetness', 0, 10), ('wind_direction', 0, 360), ('heat_index', -10, 70)
),
cells AS (UNPIVOT station_registers ON COLUMNS(* EXCLUDE (station_id, date_time)) INTO NAME measure VALUE measured)
SELECT station_id, date_time, measure, measured, CASE WHEN measured < lowest THEN 'low' ELSE 'high' END AS direction
FROM cells JOIN limits USING (measure)
WHERE NOT isnan(measured) AND measured NOT BETWEEN lowest AND highest
