SELECT * EXCLUDE (version_no, scd_id, valid_from, valid_to)
FROM $facility_history_snapshot
WHERE valid_to IS NULL
