WITH $polls
SELECT poll_id, station_id, reading_time,
       CASE WHEN reading_time IS NULL THEN 'unusable' WHEN is_new THEN 'new'
            WHEN reading_time = newest_before THEN 'repeat' ELSE 'late' END AS verdict,
       CASE WHEN verdict = 'late' THEN date_diff('second', reading_time, newest_before) END AS seconds_behind
FROM polls
