-- Every value of the staged relations as text, except facility names.
SELECT 'stage_generation' AS relation, *
FROM (SELECT reading_id AS row_key, COLUMNS(*)::VARCHAR FROM $stage_generation)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL
SELECT 'stage_facility_load', *
FROM (SELECT reading_id AS row_key, COLUMNS(*)::VARCHAR FROM $stage_facility_load)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL
SELECT 'stage_facilities', *
FROM (
    SELECT facility_id AS row_key, COLUMNS(* EXCLUDE (facility_name))::VARCHAR
    FROM $stage_facilities
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
