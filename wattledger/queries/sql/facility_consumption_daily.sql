SELECT
    facility_id,
    region,
    hour_utc::DATE AS date_utc,
    count(*) AS observed_hours,
    count(consumption_co2_kg_per_mwh) AS traced_hours,
    sum(hourly.load_mwh) AS load_mwh,
    if(
        bool_and(hourly.production_co2_kg_per_mwh IS NOT NULL),
        sum(hourly.estimated_production_proxy_co2_kg),
        NULL
    ) AS estimated_production_proxy_co2_kg,
    if(traced_hours = observed_hours, sum(hourly.load_mwh * consumption_co2_kg_per_mwh), NULL)
        AS consumption_co2_kg
FROM $facility_emissions_hourly AS hourly
LEFT JOIN $consumption_intensity_hourly USING (region, hour_utc)
GROUP BY facility_id, region, date_utc
