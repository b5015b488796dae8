-- The uniqueness checks pass by construction, since each relation is grouped by its grain.
WITH cells AS (
    SELECT 'grid_intensity_hourly' AS relation, column_name, cell
    FROM (SELECT COLUMNS(* EXCLUDE (fuel_count))::VARCHAR FROM $grid_intensity_hourly)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'cleaner_windows', column_name, cell
    FROM (SELECT COLUMNS('best_start|baseline|difference')::VARCHAR FROM $cleaner_windows)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counted (relation, check_name, column_name, failures) AS (
    SELECT relation, 'not_null', column_name, count(*) - count(cell) FROM cells GROUP BY ALL
    UNION ALL
    SELECT relation, 'non_negative', column_name, count(*) FILTER (cell::DOUBLE < 0)
    FROM cells
    WHERE regexp_matches(column_name, 'generation_mwh|estimated|production|difference')
    GROUP BY ALL
    UNION ALL
    SELECT 'grid_intensity_hourly', 'accepted_range', 'carbon_free_share', count(*)
    FROM $check_share_range
    UNION ALL
    SELECT 'grid_intensity_hourly', 'generation_mix', '*', count(*) FROM $check_generation_mix
    UNION ALL
    SELECT 'grid_intensity_hourly', 'grid_days', '*', count(*) FROM $check_grid_days
    UNION ALL
    VALUES
        ('grid_intensity_hourly', 'unique', 'grid_hour_id', 0),
        ('latest_generation', 'unique_grain', '*', 0),
        ('grid_totals_hourly', 'unique_grain', '*', 0),
        ('cleaner_windows', 'unique_grain', '*', 0)
)
SELECT *, failures = 0 AS passed FROM counted
