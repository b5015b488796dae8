WITH grid AS $grid_intensity_hourly
FROM $emissions_on_grid
