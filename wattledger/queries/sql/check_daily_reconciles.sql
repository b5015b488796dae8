SELECT
    daily.facility_id,
    date_utc,
    daily.estimated_production_proxy_co2_kg AS daily_co2_kg,
    sum(newer.estimated_production_proxy_co2_kg) AS hourly_co2_kg
FROM $facility_emissions_daily AS daily
JOIN $emissions_after_landing AS newer
    ON newer.facility_id = daily.facility_id AND newer.hour_utc::DATE = date_utc
GROUP BY ALL
HAVING abs(daily_co2_kg - hourly_co2_kg) > 1e-6
