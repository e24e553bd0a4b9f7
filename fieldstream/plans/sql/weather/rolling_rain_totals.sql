WITH $readings,
days AS (SELECT station_id, day, sum(precipitation) AS rain, bool_or(precipitation > 0) AS wet
    FROM readings GROUP BY ALL)
SELECT today.station_id, today.day,
       sum(past.rain) FILTER (today.day = past.day) AS rain_1d,
       sum(past.rain) FILTER (today.day - past.day < 7) AS rain_7d,
       sum(past.rain) FILTER (today.day - past.day < 30) AS rain_30d,
       (min(today.day - past.day) FILTER (past.wet))::INTEGER AS days_since_rain
FROM days today JOIN days past ON today.station_id = past.station_id AND past.day <= today.day
GROUP BY 1, 2
