-- Compares each copy of the register with the one before, beside the version that each leaves.
WITH walk AS $register_walk,
versions AS $facility_history_snapshot,
steps AS (
    SELECT
        now.facility_id,
        now.version_no,
        before.version_no AS old_version_no,
        before.valid_to IS NOT NULL AS was_absent,
        now.valid_to IS NOT NULL AS is_absent
    FROM walk AS now
    JOIN walk AS before ON before.facility_id = now.facility_id AND before.copy_no = now.copy_no - 1
)
SELECT
    steps.facility_id,
    steps.version_no,
    CASE
        WHEN old_version_no = 0 THEN 'registered'
        WHEN was_absent THEN 'returned'
        WHEN earlier.region IS NOT DISTINCT FROM opened.region
            THEN if(earlier.owner_name IS DISTINCT FROM opened.owner_name, 'sold', 'updated')
        ELSE if(earlier.owner_name IS DISTINCT FROM opened.owner_name, 'sold_and_moved', 'moved')
    END AS change,
    opened.valid_from AS changed_at,
    earlier.owner_name AS old_owner_name,
    opened.owner_name AS new_owner_name,
    earlier.region AS old_region,
    opened.region AS new_region
FROM steps
JOIN versions AS opened USING (facility_id, version_no)
LEFT JOIN versions AS earlier
    ON earlier.facility_id = steps.facility_id AND earlier.version_no = old_version_no
WHERE steps.version_no > old_version_no
UNION ALL
SELECT facility_id, version_no, 'removed', valid_to, owner_name, NULL, region, NULL
FROM steps
JOIN versions USING (facility_id, version_no)
WHERE is_absent AND NOT was_absent
