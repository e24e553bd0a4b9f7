WITH $polls
SELECT poll_id, station_id, polled_at, reading_time,
       regexp_replace(body, '\}\s*\z', ',"station_id":' || station_id || '}') AS message
FROM polls WHERE is_new
