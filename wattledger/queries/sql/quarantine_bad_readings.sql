SELECT relation, reading_id, string_agg(reason, ',' ORDER BY place) AS reasons
FROM (
    SELECT relation, row_key, 1, 'null_value' FROM $check_not_null
    UNION
    SELECT relation, row_key, 2, 'negative' FROM $check_non_negative
    UNION
    SELECT relation, reading_id, 3, 'unknown_key' FROM $check_relationships
) AS faults (relation, reading_id, place, reason)
WHERE relation IN ('stage_generation', 'stage_facility_load')
GROUP BY ALL
