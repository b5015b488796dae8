SELECT * EXCLUDE (load_mwh)
FROM $rounded_facility_days
ORDER BY date_utc NULLS LAST, facility_id NULLS LAST
