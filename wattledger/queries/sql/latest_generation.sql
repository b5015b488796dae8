SELECT unnest(last(revision ORDER BY ingested_at NULLS FIRST, reading_id))
FROM $stage_generation AS revision
GROUP BY revision.region, revision.hour_utc, revision.fuel_type
