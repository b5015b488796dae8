-- Walks every facility through the copies of the register one by one, carrying its last version.
WITH RECURSIVE sightings AS (
    WITH facilities AS (FROM facility_states)
    FROM $stage_facilities
), copies AS (
    SELECT observed_at, row_number() OVER (ORDER BY observed_at) AS copy_no
    FROM sightings
    GROUP BY observed_at
), walk AS (
    SELECT DISTINCT
        facility_id,
        0::BIGINT AS copy_no,
        0::BIGINT AS version_no,
        NULL::TIMESTAMP AS opened_in,
        NULL::TIMESTAMP AS valid_from,
        NULL::TIMESTAMP AS valid_to
    FROM sightings
    UNION ALL
    SELECT
        facility_id,
        copy_no + 1,
        version_no + opens::INTEGER,
        if(opens, observed_at, opened_in),
        if(opens, greatest(updated_at, valid_to), valid_from),
        CASE
            WHEN is_present THEN NULL
            WHEN is_open THEN greatest(observed_at, valid_from)
            ELSE valid_to
        END
    FROM (
        SELECT
            walk.*,
            copies.observed_at,
            updated_at,
            sightings.facility_id IS NOT NULL AS is_present,
            version_no > 0 AND valid_to IS NULL AS is_open,
            is_present AND (NOT is_open OR coalesce(updated_at > valid_from, false)) AS opens
        FROM walk
        JOIN copies ON copies.copy_no = walk.copy_no + 1
        LEFT JOIN sightings
            ON sightings.facility_id = walk.facility_id
            AND sightings.observed_at = copies.observed_at
    )
)
FROM walk
