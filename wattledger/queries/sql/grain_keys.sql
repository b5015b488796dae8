SELECT *, md5(entity || '-' || hour_utc::VARCHAR) AS row_key
FROM (
    SELECT 'grid' AS kind, region AS entity, hour_utc FROM $stage_generation
    UNION
    SELECT 'facility', facility_id, hour_utc FROM facility_load
)
WHERE entity IS NOT NULL AND hour_utc IS NOT NULL
