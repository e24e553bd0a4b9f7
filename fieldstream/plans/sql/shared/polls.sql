-- Every poll once, with its reading time and whether the gate takes it into account.
poll_documents AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
    FROM station_polls
),
poll_stamps AS (
    SELECT *, CASE WHEN regexp_full_match(doc ->> 'fecha', '\d\d?-\d\d? ([01]?\d|2[0-3]):\d\d?')
                   THEN doc ->> 'fecha' END AS stamp,
           try_strptime(year(polled_at) || ' ' || stamp, '%Y %d-%m %H:%M')::TIMESTAMPTZ AS this_year,
           try_strptime((year(polled_at) - 1) || ' ' || stamp, '%Y %d-%m %H:%M')::TIMESTAMPTZ AS last_year
    FROM poll_documents
),
timed_polls AS (
    SELECT *, CASE WHEN this_year > polled_at THEN last_year ELSE this_year END AS date_time,
           CASE WHEN status = 200 AND json_type(doc, 'lecturas') = 'OBJECT' AND len(json_keys(doc, 'lecturas')) > 0
                THEN date_time END AS reading_time
    FROM poll_stamps
),
polls AS (
    SELECT *, max(reading_time) OVER (PARTITION BY station_id ORDER BY polled_at, poll_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before,
           reading_time IS NOT NULL AND coalesce(reading_time > newest_before, true) AS is_new
    FROM timed_polls
)
