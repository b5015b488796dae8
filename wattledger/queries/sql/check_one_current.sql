SELECT
    facility_id,
    count(*) - count(valid_to) AS open_versions,
    count(*) AS versions,
    max(valid_to) AS last_closed_at
FROM $facility_history_snapshot
GROUP BY facility_id
HAVING open_versions <> 1
