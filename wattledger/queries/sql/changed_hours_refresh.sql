WITH landed AS $generation_with_batches,
touched AS (
    SELECT staged.region, staged.hour_utc, max(batch_id) AS refreshed_by_batch
    FROM (WITH grid_generation AS (FROM landed) FROM $stage_generation) AS staged
    JOIN landed USING (reading_id)
    GROUP BY ALL
)
SELECT rebuilt.*, refreshed_by_batch
FROM $grid_after_landing AS rebuilt
JOIN touched
    ON touched.region IS NOT DISTINCT FROM rebuilt.region
    AND touched.hour_utc IS NOT DISTINCT FROM rebuilt.hour_utc
