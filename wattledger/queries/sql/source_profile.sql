FROM (
    SELECT 'grid_generation', count(*), count(DISTINCT reading_id), max(ingested_at)
    FROM grid_generation
    UNION ALL
    SELECT 'facility_load', count(*), count(DISTINCT reading_id), max(ingested_at)
    FROM facility_load
    UNION ALL
    SELECT 'facilities', count(*), count(DISTINCT facility_id), max(updated_at)
    FROM facilities
    UNION ALL
    SELECT 'generation_batches', count(*), count(DISTINCT reading_id), max(ingested_at)
    FROM generation_batches
    UNION ALL
    SELECT 'load_batches', count(*), count(DISTINCT reading_id), max(ingested_at)
    FROM load_batches
    UNION ALL
    SELECT 'facility_batches', count(*), count(DISTINCT facility_id), max(updated_at)
    FROM facility_batches
) AS profiles (table_name, row_count, distinct_keys, latest_time)
