FROM $grid_after_landing
WHERE ingested_at >= ifnull((SELECT max(ingested_at) FROM $grid_intensity_hourly), '1900-01-01')
