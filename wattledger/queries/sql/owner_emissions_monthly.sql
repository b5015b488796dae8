SELECT
    owner_name,
    date_trunc('month', hour_utc)::DATE AS month_utc,
    count(DISTINCT facility_id) AS facility_count,
    count(*) AS observed_hours,
    count(*) FILTER (production_co2_kg_per_mwh IS NOT NULL) AS matched_grid_hours,
    sum(load_mwh) AS load_mwh,
    sum(estimated_production_proxy_co2_kg) AS matched_co2_kg,
    if(matched_grid_hours = observed_hours, matched_co2_kg, NULL) AS complete_co2_kg
FROM $facility_emissions_as_of
GROUP BY owner_name, month_utc
