WITH checked AS (
    SELECT DISTINCT record_id, kind, parcel_id,
           CASE kind WHEN 'harvest' THEN season::VARCHAR WHEN 'irrigation' THEN record_date::VARCHAR
                     ELSE record_id::VARCHAR END AS occasion,
           CASE WHEN parcels.parcel_id IS NULL THEN 'no_parcel'
                WHEN kind NOT IN ('harvest', 'irrigation', 'operation', 'lab') THEN 'invalid'
                WHEN kind = 'harvest' AND season IS NULL OR kind != 'harvest' AND record_date IS NULL THEN 'invalid'
           END AS fault
    FROM field_records LEFT JOIN parcels USING (parcel_id)
),
ranked AS (SELECT *, min(record_id) OVER (PARTITION BY fault, parcel_id, kind, occasion) AS winner FROM checked)
SELECT record_id, kind, parcel_id,
       coalesce(fault, CASE WHEN winner = record_id THEN 'inserted' ELSE 'duplicate' END) AS outcome,
       CASE WHEN fault IS NULL THEN winner END AS kept_record_id
FROM ranked
