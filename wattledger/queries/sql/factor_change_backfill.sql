WITH grid AS (
    FROM $grid_intensity_dated_factors
    WHERE hour_utc::DATE BETWEEN '2025-04-01' AND '2025-04-06'
    UNION ALL
    FROM $grid_intensity_hourly
    WHERE (hour_utc::DATE BETWEEN '2025-04-01' AND '2025-04-06') IS NOT TRUE
), hourly AS $emissions_on_grid
FROM $days_of_hourly
