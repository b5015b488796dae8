WITH grid AS $grid_intensity_hourly
FROM $days_of_grid
