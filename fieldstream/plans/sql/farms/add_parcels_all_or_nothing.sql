WITH $entries,
uploaded AS (SELECT *, entry ->> 'id' AS code FROM entries WHERE kind = 'parcel_batch'),
bad AS (
    SELECT payload_id FROM uploaded
    WHERE coalesce(length(code), 0) NOT BETWEEN 1 AND 100
       OR length(entry ->> 'unidad_01') > 128 OR length(entry ->> 'variedad') > 50
       OR EXISTS (SELECT 1 FROM parcels WHERE active AND area_id = uploaded.area_id AND code = uploaded.code)
       OR EXISTS (SELECT 1 FROM uploaded earlier
                  WHERE earlier.area_id = uploaded.area_id AND earlier.code = uploaded.code
                    AND [earlier.payload_id, earlier.entry_pos] < [uploaded.payload_id, uploaded.entry_pos])
),
batches AS (
    SELECT payload_id, area_id,
           (SELECT count(*) FROM uploaded WHERE payload_id = batch.payload_id) AS entries,
           (SELECT count(*) FROM bad WHERE payload_id = batch.payload_id) AS bad_entries,
           payload_id IN (SELECT payload_id FROM lists) AND payload_id NOT IN (SELECT payload_id FROM bad)
               AND coalesce(area_id IN (SELECT area_id FROM areas), false) AS accepted
    FROM landed_payloads batch WHERE kind = 'parcel_batch'
)
SELECT *, CASE WHEN accepted THEN entries ELSE 0 END AS parcels_added FROM batches
