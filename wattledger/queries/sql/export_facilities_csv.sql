SELECT
    nullif(facility_id, '') AS facility_id,
    nullif(facility_name, '') AS facility_name,
    nullif(region, '') AS region,
    nullif(owner_name, '') AS owner_name,
    updated_at
FROM facilities
