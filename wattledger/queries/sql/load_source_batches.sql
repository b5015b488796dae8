WITH verdicts AS $delivery_verdicts,
loaded AS (FROM verdicts WHERE is_loaded),
loaded_records AS (FROM facility_batches SEMI JOIN loaded USING (batch_id)),
overwrites AS (
    WITH facility_batches AS (FROM loaded_records)
    FROM $register_writes WHERE NOT is_insert
), offered AS (
    SELECT 'grid_generation' AS table_name, reading_id AS row_key, batch_id
    FROM (FROM grid_generation UNION ALL BY NAME FROM generation_batches)
    UNION ALL
    SELECT 'facility_load', reading_id, batch_id
    FROM (FROM facility_load UNION ALL BY NAME FROM load_batches)
    UNION ALL
    SELECT 'facilities', facility_id, batch_id
    FROM (FROM facilities UNION ALL BY NAME FROM facility_batches)
), inserts AS (
    SELECT table_name, first(batch_id ORDER BY batch_id NULLS FIRST) AS batch_id
    FROM offered
    WHERE batch_id IS NULL OR batch_id IN (SELECT batch_id FROM loaded)
    GROUP BY table_name, row_key
)
SELECT
    v.batch_id,
    t.name AS table_name,
    if(is_loaded, 'loaded', 'refused') AS status,
    (SELECT count(*) FROM offered AS o WHERE o.table_name = t.name AND o.batch_id = v.batch_id)
        AS offered_rows,
    (SELECT count(*) FROM inserts AS i WHERE i.table_name = t.name AND i.batch_id = v.batch_id)
        AS inserted_rows,
    (SELECT count(*) FROM overwrites AS o WHERE t.name = 'facilities' AND o.batch_id = v.batch_id)
        AS updated_rows,
    (
        SELECT count(*) FROM inserts AS i
        WHERE i.table_name = t.name AND coalesce(i.batch_id <= v.batch_id, true)
    ) AS rows_after
FROM verdicts AS v, unnest(['grid_generation', 'facility_load', 'facilities']) AS t (name)
