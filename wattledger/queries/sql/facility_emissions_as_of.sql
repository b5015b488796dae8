SELECT
    reading.facility_id,
    reading.hour_utc,
    owner_name,
    held.region,
    load_mwh,
    production_co2_kg_per_mwh,
    production_co2_kg_per_mwh * load_mwh AS estimated_production_proxy_co2_kg
FROM $latest_load AS reading
LEFT JOIN $facility_history_snapshot AS held
    ON held.facility_id = reading.facility_id
    AND reading.hour_utc >= valid_from
    AND reading.hour_utc < coalesce(valid_to, 'infinity')
LEFT JOIN $grid_intensity_hourly AS grid
    ON grid.region = held.region AND grid.hour_utc = reading.hour_utc
