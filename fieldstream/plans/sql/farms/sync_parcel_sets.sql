WITH $entries,
last_sets AS (
    SELECT area_id, max(payload_id) AS payload_id
        FROM lists WHERE kind = 'parcel_set' AND area_id IS NOT NULL GROUP BY 1
),
uploaded AS (
    SELECT area_id, entry ->> 'id' AS code, entry ->> 'unidad_01' AS unit, entry ->> 'variedad' AS variety,
           CASE WHEN regexp_full_match(entry ->> 'area', $decimal)
                THEN try_cast(entry ->> 'area' AS DOUBLE) END AS hectares,
           entry ->> 'geometry' AS outline
    FROM entries SEMI JOIN last_sets USING (payload_id) WHERE code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area_id, code ORDER BY entry_pos) = 1
),
stored AS (SELECT * FROM parcels SEMI JOIN last_sets USING (area_id) WHERE active),
updates AS (
    SELECT area_id, code, parcel_id, 'update' AS action, uploaded.unit, uploaded.variety, uploaded.hectares
    FROM stored JOIN uploaded USING (area_id, code) WHERE stored.outline IS NOT DISTINCT FROM uploaded.outline
)
SELECT * FROM updates
UNION ALL
SELECT area_id, code, parcel_id, 'deactivate', unit, variety, hectares FROM stored ANTI JOIN updates USING (parcel_id)
UNION ALL
SELECT area_id, code, NULL, 'add', unit, variety, hectares FROM uploaded ANTI JOIN updates USING (area_id, code)
