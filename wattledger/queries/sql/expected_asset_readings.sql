SELECT 'region' AS kind, region AS asset, hour_utc, ingested_at
FROM grid_regions LEFT JOIN $stage_generation USING (region)
UNION ALL
SELECT 'facility', facility_id, hour_utc, ingested_at
FROM facilities LEFT JOIN facility_load USING (facility_id)
