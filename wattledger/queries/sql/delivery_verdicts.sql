-- Takes the deliveries in turn, judging each against the log that the accepted ones have left.
WITH RECURSIVE offered AS (
    FROM grid_generation UNION ALL BY NAME FROM generation_batches
), deliveries AS (
    SELECT batch_id, max(ingested_at) AS last_arrival, row_number() OVER (ORDER BY batch_id) AS turn
    FROM (
        SELECT batch_id, ingested_at FROM generation_batches
        UNION ALL SELECT batch_id, NULL FROM load_batches
        UNION ALL SELECT batch_id, NULL FROM facility_batches
    )
    GROUP BY batch_id
), walk AS (
    SELECT 0::BIGINT AS turn, []::BIGINT[] AS accepted
    UNION ALL
    SELECT
        deliveries.turn,
        if(
            last_arrival < (
                SELECT max(arrival)
                FROM (
                    SELECT first(ingested_at ORDER BY offered.batch_id NULLS FIRST, ingested_at)
                    FROM offered
                    WHERE offered.batch_id IS NULL OR list_contains(accepted, offered.batch_id)
                    GROUP BY reading_id
                ) AS landed (arrival)
            ),
            accepted,
            list_append(accepted, deliveries.batch_id)
        )
    FROM walk
    JOIN deliveries ON deliveries.turn = walk.turn + 1
)
SELECT batch_id, list_contains(accepted, batch_id) AS is_loaded
FROM deliveries
JOIN walk USING (turn)
