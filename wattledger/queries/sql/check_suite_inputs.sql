WITH cells AS (
    SELECT relation, column_name, cell FROM $staged_cells
    UNION ALL SELECT 'grid_generation', 'reading_id', reading_id FROM grid_generation
    UNION ALL SELECT 'facility_load', 'reading_id', reading_id FROM facility_load
    UNION ALL SELECT 'facilities', 'facility_id', facility_id FROM facilities
    UNION ALL
    SELECT 'fuel_factors', column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fuel_factors)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counted (relation, check_name, column_name, failures) AS (
    SELECT relation, 'not_null', column_name, count(*) - count(cell) FROM cells GROUP BY ALL
    UNION ALL
    SELECT relation, 'unique', column_name, count(*) FILTER (copies > 1)
    FROM (SELECT *, count(cell) AS copies FROM cells GROUP BY ALL)
    WHERE column_name = 'reading_id'
        OR (column_name = 'facility_id' AND relation LIKE '%facilities')
        OR (column_name = 'fuel_type' AND relation = 'fuel_factors')
    GROUP BY ALL
    UNION ALL
    SELECT relation, 'non_negative', column_name, count(row_key)
    FROM (
        VALUES
            ('fuel_factors', 'co2_kg_per_mwh'),
            ('stage_generation', 'generation_mwh'),
            ('stage_facility_load', 'load_mwh')
    ) AS checked (relation, column_name)
    LEFT JOIN $check_non_negative USING (relation)
    GROUP BY ALL
    UNION ALL
    SELECT relation, 'relationships', column_name, count(reading_id)
    FROM (VALUES ('stage_generation', 'fuel_type'), ('stage_facility_load', 'facility_id'))
        AS checked (relation, column_name)
    LEFT JOIN $check_relationships USING (relation)
    GROUP BY ALL
    UNION ALL
    SELECT 'stage_facilities', 'accepted_values', 'region', count(DISTINCT region)
    FROM $check_accepted_regions
)
SELECT *, failures = 0 AS passed FROM counted
