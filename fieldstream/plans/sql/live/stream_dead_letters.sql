WITH $messages
SELECT poll_id, station_id, polled_at, reason, body FROM messages WHERE reason IS NOT NULL
