WITH revisions AS $stage_generation
SELECT
    fuel.fuel_type,
    fuel.reading_id,
    fuel.generation_mwh,
    (
        SELECT count(*)
        FROM revisions AS other
        WHERE other.region = fuel.region
            AND other.hour_utc = fuel.hour_utc
            AND other.fuel_type IS NOT DISTINCT FROM fuel.fuel_type
    ) AS revisions,
    co2_kg_per_mwh,
    fuel.generation_mwh * co2_kg_per_mwh AS fuel_co2_kg,
    production_co2_kg_per_mwh AS hour_co2_kg_per_mwh,
    100 * carbon_free_share AS hour_carbon_free_percent
FROM $join_fuel_factors AS fuel
JOIN $grid_intensity_hourly USING (region, hour_utc)
WHERE region = 'ORVANE' AND hour_utc = TIMESTAMP '2025-03-26 18:00:00'
