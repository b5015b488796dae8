FROM $grid_intensity_hourly
