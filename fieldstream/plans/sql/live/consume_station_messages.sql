WITH $messages
SELECT station_id, date_time, temperature, radiation, relative_humidity, precipitation, wind_speed, wetness,
       wind_direction, heat_index, poll_id
FROM messages ANTI JOIN station_registers USING (station_id, date_time)
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY station_id, date_time ORDER BY polled_at, poll_id) = 1
