WITH $entries,
edits AS (
    SELECT payload_id, entry_pos, kind = 'record_deletes' AS deletes,
           CASE WHEN regexp_full_match(entry ->> 'id', '[+-]?\d+')
                THEN try_cast(entry ->> 'id' AS BIGINT) END AS record_id,
           CASE WHEN regexp_full_match(entry ->> 'cantidad', $decimal)
                THEN try_cast(entry ->> 'cantidad' AS DOUBLE) END AS new_amount
    FROM entries WHERE kind IN ('record_updates', 'record_deletes')
)
SELECT record_id,
       CASE WHEN bool_or(deletes) THEN 'deleted' WHEN count(new_amount) > 0
            THEN 'updated' ELSE 'unchanged' END AS outcome,
       CASE outcome WHEN 'updated' THEN last(new_amount ORDER BY payload_id, entry_pos) FILTER (new_amount IS NOT NULL)
                    WHEN 'unchanged' THEN first(amount) END AS amount
FROM field_records LEFT JOIN edits USING (record_id) GROUP BY record_id
