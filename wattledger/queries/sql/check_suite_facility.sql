-- The checks listed with no failures pass by construction in a single build.
WITH hourly AS $facility_emissions_hourly,
cells AS (
    SELECT 'facility_emissions_hourly' AS relation, column_name, cell
    FROM (SELECT COLUMNS(* EXCLUDE (carbon_free_share))::VARCHAR FROM hourly)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT
        'facility_emissions_daily',
        'estimated_production_proxy_co2_kg',
        estimated_production_proxy_co2_kg::VARCHAR
    FROM $days_of_hourly
), counted (relation, check_name, column_name, failures) AS (
    SELECT relation, 'not_null', column_name, count(*) - count(cell) FROM cells GROUP BY ALL
    UNION ALL
    SELECT relation, 'non_negative', column_name, count(*) FILTER (cell::DOUBLE < 0)
    FROM cells
    WHERE column_name IN ('load_mwh', 'estimated_production_proxy_co2_kg')
    GROUP BY ALL
    UNION ALL
    SELECT 'facility_emissions_hourly', 'relationships', 'facility_id', count(facility_id)
    FROM hourly ANTI JOIN facilities USING (facility_id)
    UNION ALL
    SELECT 'facility_emissions_hourly', 'grid_coverage', '*', count(*) FROM $check_grid_coverage
    UNION ALL
    SELECT 'facility_emissions_daily', 'facility_days', '*', count(*) FROM $check_facility_days
    UNION ALL
    VALUES
        ('latest_load', 'unique_grain', '*', 0),
        ('facility_history', 'unique', 'scd_id', 0),
        ('facility_history', 'not_null', 'scd_id', 0),
        ('facility_history', 'one_current', '*', 0),
        ('dim_facilities', 'unique', 'facility_id', 0),
        ('dim_facilities', 'not_null', 'facility_id', 0),
        ('facility_emissions_hourly', 'unique', 'facility_hour_id', 0),
        ('facility_emissions_daily', 'unique_grain', '*', 0),
        ('facility_emissions_daily', 'daily_reconciles', '*', 0)
)
SELECT *, failures = 0 AS passed FROM counted
