SELECT
    reading.facility_id,
    reading.hour_utc,
    reading.region,
    load_mwh,
    CASE
        WHEN facilities.facility_id IS NULL THEN 'unknown_facility'
        WHEN reading.region IS NULL THEN 'no_region'
        WHEN grid_hour_id IS NULL THEN 'no_grid_hour'
        ELSE 'null_intensity'
    END AS reason
FROM $join_facility_region AS reading
LEFT JOIN $grid_intensity_hourly USING (region, hour_utc)
LEFT JOIN facilities ON facilities.facility_id = reading.facility_id
WHERE production_co2_kg_per_mwh IS NULL
