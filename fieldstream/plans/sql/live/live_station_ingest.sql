WITH $messages
SELECT station_id, date_time, temperature, radiation, relative_humidity, precipitation, wind_speed, wetness,
       wind_direction, heat_index, poll_id
FROM messages ANTI JOIN station_registers USING (station_id, date_time)
WHERE is_new AND reason IS NULL
