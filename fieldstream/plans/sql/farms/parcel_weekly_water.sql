WITH $readings,
rain AS (
    SELECT parcel_id, week_start, rain_mm
    FROM (SELECT station_id, week_start, sum(precipitation) AS rain_mm FROM readings GROUP BY ALL)
    JOIN parcels USING (station_id)
),
irrigations AS (
    SELECT * FROM field_records WHERE kind = 'irrigation' AND record_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parcel_id, record_date ORDER BY record_id) = 1
),
irrigated AS (
    SELECT parcel_id, date_trunc('week', record_date)::DATE AS week_start, sum(amount) FILTER (isfinite(amount)) AS mm
    FROM irrigations GROUP BY 1, 2
)
SELECT parcel_id, week_start, rain_mm, coalesce(mm, 0) AS irrigation_mm, rain_mm + irrigation_mm AS water_mm
FROM rain FULL JOIN irrigated USING (parcel_id, week_start)
WHERE parcel_id IN (SELECT parcel_id FROM parcels WHERE active)
