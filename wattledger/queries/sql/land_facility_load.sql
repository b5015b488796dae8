SELECT DISTINCT ON (reading_id) * EXCLUDE (batch_id)
FROM (FROM facility_load UNION ALL BY NAME FROM load_batches)
ORDER BY batch_id NULLS FIRST, ingested_at, facility_id, hour_utc, load_kwh
