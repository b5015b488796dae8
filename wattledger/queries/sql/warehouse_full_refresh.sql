WITH landed_generation AS $land_generation,
landed_load AS $land_facility_load,
open_versions AS $current_facilities
FROM (
    WITH grid_generation AS (FROM landed_generation),
    facility_load AS (FROM landed_load),
    facilities AS (FROM open_versions)
    FROM $build_warehouse
)
WHERE relation IN (
    'dim_facilities', 'grid_intensity_hourly', 'facility_emissions_hourly',
    'facility_emissions_daily', 'cleaner_windows'
)
UNION ALL
SELECT 'facility_history', count(*), NULL, NULL FROM $facility_history_snapshot
