SELECT unnest(last(revision ORDER BY ingested_at NULLS FIRST, reading_id))
FROM $stage_facility_load AS revision
GROUP BY revision.facility_id, revision.hour_utc
