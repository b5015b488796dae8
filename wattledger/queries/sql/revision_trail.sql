SELECT
    *,
    row_number() OVER (trail ORDER BY ingested_at NULLS FIRST, reading_id) AS revision_no,
    count(*) OVER trail AS revision_count,
    revision_no = revision_count AS is_current
FROM $stage_generation
WINDOW trail AS (PARTITION BY hour_utc, region, fuel_type)
QUALIFY revision_count > 1 AND revision_no <= 10
