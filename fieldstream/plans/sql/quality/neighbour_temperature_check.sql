WITH $readings,
$station_distances,
levelled AS (
    SELECT station_id, hour_start, avg(temperature) + 0.0065::DOUBLE * any_value(altitude) AS sea_level_temp
    FROM readings JOIN placed USING (station_id) WHERE temperature IS NOT NULL GROUP BY 1, 2
)
SELECT own.station_id, own.hour_start, own.sea_level_temp, count(*) AS neighbours,
       median(other.sea_level_temp) AS neighbour_median
FROM levelled own
JOIN station_distances near ON near.station_id = own.station_id AND km <= 30
JOIN levelled other ON other.station_id = near.other_id AND other.hour_start = own.hour_start
GROUP BY 1, 2, 3
HAVING neighbours >= 3 AND round(abs(own.sea_level_temp - neighbour_median), 6) > 4
