SELECT DISTINCT record_id, parcel_id, parcels.area_id, code, variety, season, amount
FROM field_records JOIN parcels USING (parcel_id)
WHERE kind = 'harvest' AND season IN (2024, 2025) AND amount BETWEEN 90 AND 130
  AND variety IN ('QZ-221', 'VR-58', 'Ñandé 9')
