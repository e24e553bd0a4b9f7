WITH slots AS (
    SELECT station_id, date_time::DATE AS day, hour(date_time) * 4 + minute(date_time) // 15 AS slot, count(*) AS n
    FROM station_registers GROUP BY ALL
),
gaps AS (SELECT *, slot - lag(slot, 1, -1) OVER (PARTITION BY station_id, day ORDER BY slot) - 1 AS gap FROM slots),
calendar AS (
    SELECT station_id, unnest(generate_series(DATE '2024-10-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM stations
)
SELECT station_id, day, coalesce(sum(n), 0)::BIGINT AS readings, count(slot)::INTEGER AS filled_slots,
       coalesce(greatest(max(gap), 95 - max(slot)), 96)::INTEGER AS longest_gap_slots
FROM calendar LEFT JOIN gaps USING (station_id, day) GROUP BY ALL
