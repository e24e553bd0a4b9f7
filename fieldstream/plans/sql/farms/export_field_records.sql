SELECT DISTINCT record_id, parcels.area_id, parcel_id, nullif(code, '') AS code, nullif(kind, '') AS kind, season,
       record_date, amount, nullif(note, '') AS note
FROM field_records JOIN parcels USING (parcel_id)
