WITH $report_lines,
merged AS (
    SELECT station_id, date_time,
           coalesce(line.temperature, stored.temperature) AS temperature,
           coalesce(line.radiation, stored.radiation) AS radiation,
           coalesce(line.relative_humidity, stored.relative_humidity) AS relative_humidity,
           coalesce(line.precipitation, stored.precipitation) AS precipitation,
           coalesce(line.wind_speed, stored.wind_speed) AS wind_speed,
           coalesce(line.wetness, stored.wetness) AS wetness,
           coalesce(line.wind_direction, stored.wind_direction) AS wind_direction,
           coalesce(line.heat_index, stored.heat_index) AS heat_index,
           CASE WHEN stored.station_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM reported line LEFT JOIN station_registers stored USING (station_id, date_time)
    WHERE copy_no = copies
)
SELECT * FROM merged EXCEPT SELECT *, 'updated' FROM station_registers
