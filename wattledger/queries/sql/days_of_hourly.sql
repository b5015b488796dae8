-- The daily mart of the facility fact `hourly`.
WITH days AS (
    SELECT
        facility_id,
        any_value(region) AS region,
        hour_utc::DATE AS date_utc,
        count(*) AS hours,
        count(*) FILTER (production_co2_kg_per_mwh IS NULL) AS without_intensity,
        count(*) FILTER (carbon_free_share IS NULL) AS without_share,
        sum(load_mwh) AS mwh,
        sum(estimated_production_proxy_co2_kg) AS kg,
        sum(carbon_free_share * load_mwh) AS free_mwh
    FROM hourly
    GROUP BY ALL
)
SELECT
    facility_id,
    region,
    date_utc,
    hours AS observed_hours,
    hours - without_intensity AS matched_grid_hours,
    mwh AS load_mwh,
    if(without_intensity = 0, kg, NULL) AS estimated_production_proxy_co2_kg,
    if(without_intensity = 0 AND mwh <> 0, kg / mwh, NULL) AS load_weighted_co2_kg_per_mwh,
    if(without_share = 0 AND mwh <> 0, free_mwh / mwh, NULL) AS load_weighted_carbon_free_share
FROM days
