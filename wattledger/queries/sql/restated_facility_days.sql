WITH upserted AS $upsert_facilities,
rebuilt AS (
    WITH facilities AS (FROM upserted), hourly AS $emissions_after_landing
    FROM $days_of_hourly
)
SELECT
    published.facility_id,
    published.date_utc,
    published.region AS old_region,
    rebuilt.region AS new_region,
    published.load_mwh AS old_load_mwh,
    rebuilt.load_mwh AS new_load_mwh,
    published.estimated_production_proxy_co2_kg AS old_co2_kg,
    rebuilt.estimated_production_proxy_co2_kg AS new_co2_kg
FROM $facility_emissions_daily AS published
JOIN rebuilt
    ON rebuilt.facility_id IS NOT DISTINCT FROM published.facility_id
    AND rebuilt.date_utc IS NOT DISTINCT FROM published.date_utc
WHERE old_region IS DISTINCT FROM new_region
    OR coalesce(abs(old_load_mwh - new_load_mwh) > 1e-6, old_load_mwh IS DISTINCT FROM new_load_mwh)
    OR coalesce(abs(old_co2_kg - new_co2_kg) > 1e-6, old_co2_kg IS DISTINCT FROM new_co2_kg)
