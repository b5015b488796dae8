WITH RECURSIVE feeds (upstream, downstream) AS (
    VALUES
        ('stage_generation', 'latest_generation'),
        ('latest_generation', 'grid_totals_hourly'),
        ('fuel_factors', 'grid_totals_hourly'),
        ('grid_totals_hourly', 'grid_intensity_hourly'),
        ('grid_intensity_hourly', 'cleaner_windows'),
        ('grid_intensity_hourly', 'facility_emissions_hourly'),
        ('stage_facility_load', 'latest_load'),
        ('latest_load', 'facility_emissions_hourly'),
        ('stage_facilities', 'facility_history'),
        ('facility_history', 'dim_facilities'),
        ('dim_facilities', 'facility_emissions_hourly'),
        ('facility_emissions_hourly', 'facility_emissions_daily')
), results AS (
    FROM $check_suite_inputs UNION ALL FROM $check_suite_grid UNION ALL FROM $check_suite_facility
), judged AS (
    SELECT
        allowed_percent,
        relation,
        row_count,
        count(*) FILTER (failures * 100 > allowed_percent * row_count) AS blocking_checks
    FROM $build_warehouse JOIN results USING (relation), unnest([0, 5]) AS runs (allowed_percent)
    GROUP BY ALL
), skipped AS (
    SELECT allowed_percent, downstream AS relation
    FROM judged JOIN feeds ON upstream = relation
    WHERE blocking_checks > 0
    UNION
    SELECT allowed_percent, downstream FROM skipped JOIN feeds ON upstream = relation
)
SELECT
    allowed_percent,
    relation,
    if(blocking_checks > 0, 'failed', 'passed') AS status,
    row_count,
    blocking_checks
FROM judged ANTI JOIN skipped USING (allowed_percent, relation)
UNION ALL
SELECT allowed_percent, relation, 'skipped', NULL, NULL FROM skipped
