SELECT region, hour_utc, generation_mwh, carbon_free_generation_mwh, carbon_free_share
FROM $grid_intensity_hourly
WHERE carbon_free_share NOT BETWEEN 0 AND 1
