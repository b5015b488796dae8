WITH landed_generation AS $land_generation
FROM (WITH grid_generation AS (FROM landed_generation) FROM $grid_intensity_hourly)
