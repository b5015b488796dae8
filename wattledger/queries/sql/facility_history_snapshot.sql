WITH sightings AS (
    WITH facilities AS (FROM facility_states)
    FROM $stage_facilities
), versions AS (
    SELECT facility_id, version_no, opened_in AS observed_at, valid_from, max(valid_to) AS left_at
    FROM $register_walk
    GROUP BY ALL
)
SELECT
    sightings.* EXCLUDE (observed_at),
    version_no,
    md5(facility_id || '-' || version_no) AS scd_id,
    valid_from,
    coalesce(left_at, lead(valid_from) OVER (PARTITION BY facility_id ORDER BY version_no))
        AS valid_to
FROM sightings
JOIN versions USING (facility_id, observed_at)
