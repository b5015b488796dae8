SELECT region, hour_utc, fuel_count, generation_mwh
FROM $grid_intensity_hourly
WHERE NOT (fuel_count = 6 AND generation_mwh > 0)
