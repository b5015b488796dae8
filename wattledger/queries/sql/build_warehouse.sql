WITH grid AS $grid_intensity_hourly, hourly AS $emissions_on_grid
FROM (
    SELECT 'fuel_factors', count(*), NULL::DOUBLE, NULL::DOUBLE FROM fuel_factors
    UNION ALL
    SELECT unnest(['stage_facilities', 'facility_history', 'dim_facilities']), count(*), NULL, NULL
    FROM facilities
    UNION ALL
    SELECT 'stage_generation', count(*), sum(generation_mwh), NULL FROM grid_generation
    UNION ALL
    SELECT 'stage_facility_load', count(*), sum(load_mwh), NULL FROM $stage_facility_load
    UNION ALL
    SELECT 'latest_generation', count(*), sum(generation_mwh), NULL FROM $latest_generation
    UNION ALL
    SELECT 'latest_load', count(*), sum(load_mwh), NULL FROM $latest_load
    UNION ALL
    SELECT
        unnest(['grid_totals_hourly', 'grid_intensity_hourly']),
        count(*), sum(generation_mwh), sum(estimated_co2_kg)
    FROM grid
    UNION ALL
    SELECT
        'facility_emissions_hourly', count(*), sum(load_mwh), sum(estimated_production_proxy_co2_kg)
    FROM hourly
    UNION ALL
    SELECT
        'facility_emissions_daily', count(*), sum(load_mwh), sum(estimated_production_proxy_co2_kg)
    FROM $days_of_hourly
    UNION ALL
    SELECT 'cleaner_windows', count(*), NULL, NULL FROM $cleaner_windows
) AS totals (relation, row_count, total_mwh, total_co2_kg)
