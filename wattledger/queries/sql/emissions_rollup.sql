WITH hours AS (
    SELECT hourly.*, owner_name, date_trunc('month', hour_utc)::DATE AS month_utc
    FROM $facility_emissions_hourly AS hourly
    LEFT JOIN $stage_facilities USING (facility_id)
)
SELECT
    CASE grouping(month_utc, region, owner_name)
        WHEN 0 THEN 'owner' WHEN 1 THEN 'region' WHEN 3 THEN 'month' ELSE 'total'
    END AS level,
    month_utc,
    region,
    owner_name,
    count(*) AS observed_hours,
    sum(hours.load_mwh) AS load_mwh,
    sum(hours.load_mwh) FILTER (production_co2_kg_per_mwh IS NOT NULL) AS matched_load_mwh,
    sum(estimated_production_proxy_co2_kg) AS matched_co2_kg,
    matched_co2_kg / nullif(matched_load_mwh, 0) AS matched_co2_kg_per_mwh
FROM hours
GROUP BY ROLLUP (month_utc, region, owner_name)
