WITH $polls
SELECT station_id, max(reading_time) AS last_updated, max(polled_at) AS last_checked
FROM polls WHERE reading_time IS NOT NULL GROUP BY station_id
