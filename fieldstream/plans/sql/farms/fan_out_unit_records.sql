SELECT DISTINCT record_id, parcels.parcel_id, area_id, kind, season, record_date, amount
FROM field_records JOIN parcels USING (area_id, unit)
WHERE field_records.parcel_id IS NULL AND active
