WITH days AS (
    SELECT
        facility_id,
        date_utc,
        load_mwh,
        estimated_production_proxy_co2_kg AS kg,
        load_weighted_co2_kg_per_mwh AS rate
    FROM $facility_emissions_daily
)
SELECT
    facility_id,
    date_utc,
    load_mwh,
    sign(load_mwh) * floor(abs(load_mwh) * 100 + 0.5000001) / 100 AS mwh,
    sign(kg) * floor(abs(kg) * 100 + 0.5000001) / 100 AS estimated_co2_kg,
    sign(rate) * floor(abs(rate) * 100 + 0.5000001) / 100 AS kg_per_mwh
FROM days
