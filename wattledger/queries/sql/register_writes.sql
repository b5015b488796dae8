-- Every record that is ever stored in the register; `batch_id` is null for those there before.
WITH candidates AS (
    SELECT DISTINCT ON (facility_id, batch_id) *
    FROM (FROM facilities UNION ALL BY NAME FROM facility_batches)
    ORDER BY updated_at DESC NULLS LAST, facility_name, region, owner_name
)
SELECT *, count(*) OVER earlier = 0 AS is_insert
FROM candidates
WINDOW earlier AS (
    PARTITION BY facility_id
    ORDER BY batch_id NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY is_insert OR (
    first_value(updated_at) OVER earlier IS NOT NULL AND updated_at > max(updated_at) OVER earlier
)
