SELECT station_id, date_time AS silent_since, lead(date_time) OVER (PARTITION BY station_id
    ORDER BY date_time) AS back_at
FROM station_registers
QUALIFY coalesce(back_at, max(date_time) OVER ()) > date_time + INTERVAL 60 MINUTES
