FROM (
    SELECT 'stage_generation', reading_id, fuel_type
    FROM $stage_generation ANTI JOIN fuel_factors USING (fuel_type)
    UNION ALL
    SELECT 'stage_facility_load', reading_id, facility_id
    FROM facility_load ANTI JOIN facilities USING (facility_id)
) AS unmatched (relation, reading_id, missing_key)
WHERE missing_key IS NOT NULL
