-- A delivered row counts if its hour reaches the watermark in its own refresh or a later one.
WITH landed AS $generation_with_batches,
refreshes AS (
    SELECT turn.batch_id, ifnull(max(landed.ingested_at), '1900-01-01') AS watermark
    FROM (SELECT DISTINCT batch_id FROM generation_batches) AS turn
    LEFT JOIN landed ON coalesce(landed.batch_id < turn.batch_id, true)
    GROUP BY ALL
), labelled AS (
    SELECT staged.*, batch_id
    FROM (WITH grid_generation AS (FROM landed) FROM $stage_generation) AS staged
    JOIN landed USING (reading_id)
), selecting AS (
    SELECT labelled.*, max(refreshes.batch_id) AS last_refresh
    FROM labelled
    LEFT JOIN refreshes
        ON ingested_at >= watermark AND coalesce(labelled.batch_id <= refreshes.batch_id, true)
    GROUP BY ALL
), counted AS (
    FROM selecting
    QUALIFY batch_id IS NULL OR batch_id <= max(last_refresh) OVER (PARTITION BY region, hour_utc)
)
FROM (WITH grid_generation AS (FROM counted) FROM $grid_intensity_hourly)
