SELECT station_id, date_time, station_name, station_registers.* EXCLUDE (station_id, date_time)
FROM station_registers LEFT JOIN stations USING (station_id)
WHERE station_id = 1 AND $first_ten_days
