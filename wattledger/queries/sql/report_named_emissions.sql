SELECT facility_name, date_utc, load_mwh, estimated_co2_kg, kg_per_mwh AS weighted_intensity
FROM $rounded_facility_days
JOIN $stage_facilities USING (facility_id)
ORDER BY date_utc NULLS LAST, facility_name NULLS LAST
