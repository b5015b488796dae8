FROM (
    SELECT 'stage_generation', reading_id, generation_mwh FROM grid_generation
    UNION ALL
    SELECT 'stage_facility_load', reading_id, load_mwh FROM $stage_facility_load
    UNION ALL
    SELECT 'fuel_factors', fuel_type, co2_kg_per_mwh FROM fuel_factors
) AS amounts (relation, row_key, amount)
WHERE amount < 0
