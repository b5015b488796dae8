-- The landed log, with the delivery that brought each row; null for rows that were stored before.
SELECT DISTINCT ON (reading_id) *
FROM (FROM grid_generation UNION ALL BY NAME FROM generation_batches)
ORDER BY batch_id NULLS FIRST, ingested_at, region, hour_utc, fuel_type, generation_mwh
