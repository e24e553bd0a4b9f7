SELECT station_id, date_time, temperature AS last_temp, wind_speed AS last_wind_speed, precipitation AS last_precip
FROM station_registers
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY date_time DESC) = 1
