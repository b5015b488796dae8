SELECT DISTINCT ON (facility_id) * EXCLUDE (batch_id, is_insert)
FROM $register_writes
ORDER BY batch_id DESC NULLS LAST
