WITH requests AS (
    SELECT payload_id, status, CASE WHEN json_valid(body) THEN body END AS doc,
           CASE WHEN start_date <= end_date THEN start_date WHEN start_date > end_date
                THEN end_date END AS window_start,
           CASE WHEN start_date <= end_date THEN end_date WHEN start_date > end_date THEN start_date END AS window_end,
           CASE WHEN json_type(doc, 'download_link') = 'VARCHAR' THEN doc ->> 'download_link' END AS link
    FROM landed_payloads WHERE kind = 'download'
)
SELECT payload_id, window_start, window_end,
       CASE WHEN window_start IS NULL OR window_end - window_start > 12 THEN 'bad_window'
            WHEN status = 400 THEN 'no_data'
            WHEN status IS DISTINCT FROM 200 THEN 'failed'
            WHEN contains(link, '/') THEN 'ok' ELSE 'no_link' END AS outcome,
       CASE WHEN outcome = 'ok' THEN string_split(link, '/')[-2] END AS file_id,
       'https://files.example/uc?id=' || file_id || '&export=download' AS download_url
FROM requests
