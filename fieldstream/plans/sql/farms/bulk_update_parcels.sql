WITH $entries,
edits AS (
    SELECT payload_id, entry_pos, area_id, entry ->> 'unidad_01' AS unit, entry ->> 'variedad' AS new_variety,
           CASE WHEN regexp_full_match(entry ->> 'fs', '\d{4}-\d\d-\d\d')
                THEN try_cast(entry ->> 'fs' AS DATE) END AS new_date
    FROM entries WHERE kind = 'parcel_edits'
)
SELECT parcel_id,
       coalesce(last(new_variety ORDER BY payload_id, entry_pos) FILTER (new_variety IS NOT NULL), variety) AS variety,
       coalesce(last(new_date ORDER BY payload_id, entry_pos) FILTER (new_date IS NOT NULL), sown_on) AS sown_on,
       count(payload_id) AS edits
FROM parcels LEFT JOIN edits ON active AND parcels.area_id = edits.area_id AND parcels.unit = edits.unit
GROUP BY parcel_id, parcels.variety, parcels.sown_on
