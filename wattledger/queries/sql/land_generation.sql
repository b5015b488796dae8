SELECT * EXCLUDE (batch_id)
FROM $generation_with_batches
