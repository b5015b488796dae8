WITH landed_generation AS $land_generation,
landed_load AS $land_facility_load,
upserted AS $upsert_facilities,
rebuilt AS (
    WITH grid_generation AS (FROM landed_generation),
    facility_load AS (FROM landed_load),
    facilities AS (FROM upserted)
    FROM $build_warehouse
), counts AS (
    SELECT relation, built.row_count AS earlier, rebuilt.row_count AS later
    FROM $build_warehouse AS built
    JOIN rebuilt USING (relation)
), layered AS (
    SELECT
        CASE
            WHEN relation LIKE 'stage%' THEN 'staging'
            WHEN relation LIKE 'latest%' OR relation = 'grid_totals_hourly' THEN 'intermediate'
            WHEN relation = 'fuel_factors' THEN 'reference'
            WHEN relation = 'facility_history' THEN 'snapshots'
            ELSE 'marts'
        END AS layer,
        *
    FROM counts
    UNION ALL
    SELECT 'raw', replace(relation[7:], 'generation', 'grid_generation'), earlier, later
    FROM counts
    WHERE relation LIKE 'stage%'
), closed AS (
    SELECT count(*) AS versions
    FROM upserted
    JOIN facilities USING (facility_id)
    WHERE upserted.updated_at > facilities.updated_at
)
SELECT
    layer,
    relation,
    if(layer IN ('staging', 'intermediate'), 'view', 'table') AS kind,
    earlier AS rows_built,
    if(kind = 'view' OR layer = 'raw', later, earlier) AS rows_landed,
    later + if(layer = 'snapshots', versions, 0) AS rows_rebuilt
FROM layered, closed
