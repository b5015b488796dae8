SELECT * EXCLUDE (grid_hour_id, production_co2_kg_per_mwh, carbon_free_share)
FROM $grid_intensity_hourly
