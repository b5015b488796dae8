-- The facility fact, with the intensities of `grid`.
SELECT
    md5(coalesce(facility_id, '<null>') || '-' || coalesce(hour_utc::VARCHAR, '<null>'))
        AS facility_hour_id,
    facility_id,
    region,
    hour_utc,
    load_mwh,
    production_co2_kg_per_mwh,
    carbon_free_share,
    production_co2_kg_per_mwh * load_mwh AS estimated_production_proxy_co2_kg
FROM $join_facility_region
LEFT JOIN grid USING (region, hour_utc)
