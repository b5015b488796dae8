WITH days AS (
    SELECT
        facility_id,
        timezone(zones.name, timezone('UTC', hour_utc))::DATE AS local_date,
        time_zone,
        zones.name AS known_zone,
        count(*) AS observed_hours,
        sum(load_mwh) AS load_mwh,
        bool_and(production_co2_kg_per_mwh IS NOT NULL) AS is_matched,
        sum(estimated_production_proxy_co2_kg) AS kg
    FROM $facility_emissions_hourly
    LEFT JOIN grid_regions USING (region)
    LEFT JOIN pg_timezone_names() AS zones ON zones.name = time_zone
    GROUP BY ALL
)
SELECT
    facility_id,
    local_date,
    time_zone,
    (
        epoch(timezone(known_zone, (local_date + 1)::TIMESTAMP))
        - epoch(timezone(known_zone, local_date::TIMESTAMP))
    ) / 3600 AS day_hours,
    observed_hours,
    load_mwh,
    if(is_matched, kg, NULL) AS estimated_production_proxy_co2_kg
FROM days
