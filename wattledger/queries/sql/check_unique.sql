FROM (
    SELECT
        'generation_batches' AS table_name,
        reading_id,
        count(*) AS occurrences,
        count(DISTINCT (region, hour_utc, fuel_type, generation_mwh, ingested_at))
            AS distinct_contents
    FROM generation_batches
    GROUP BY reading_id
    UNION ALL
    SELECT
        'load_batches',
        reading_id,
        count(*),
        count(DISTINCT (facility_id, hour_utc, load_kwh, ingested_at))
    FROM load_batches
    GROUP BY reading_id
)
WHERE occurrences > 1
