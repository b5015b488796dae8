WITH remaining_generation AS (
    FROM grid_generation
    WHERE (ingested_at >= '2025-04-01' AND ingested_at < '2025-04-02 06:00:00') IS NOT true
), remaining_load AS (
    FROM facility_load
    WHERE (ingested_at >= '2025-04-01' AND ingested_at < '2025-04-02 06:00:00') IS NOT true
)
FROM (
    WITH grid_generation AS (FROM remaining_generation), facility_load AS (FROM remaining_load)
    FROM $facility_emissions_daily
)
