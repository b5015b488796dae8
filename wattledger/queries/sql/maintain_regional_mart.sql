WITH loaded AS (FROM $delivery_verdicts WHERE is_loaded),
loaded_generation AS (FROM generation_batches SEMI JOIN loaded USING (batch_id)),
grid AS (WITH generation_batches AS (FROM loaded_generation) FROM $grid_incremental_refresh)
SELECT
    * EXCLUDE (amounts),
    (region IS NULL)::BIGINT
    + (date_utc IS NULL)::BIGINT
    + len([amount FOR amount IN amounts IF amount IS NULL OR amount < 0])
    + coalesce(
        observed_hours <> 24 OR amounts[1] <= 0 OR abs(amounts[2] - amounts[1] * amounts[3]) > 1e-6,
        false
    )::BIGINT AS failed_checks
FROM (
    SELECT *, [generation_mwh, estimated_co2_kg, generation_weighted_co2_kg_per_mwh] AS amounts
    FROM $days_of_grid
)
