WITH landed_generation AS $land_generation, landed_load AS $land_facility_load
FROM (
    WITH grid_generation AS (FROM landed_generation), facility_load AS (FROM landed_load)
    FROM $facility_emissions_hourly
)
