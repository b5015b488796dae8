WITH factored AS (
    SELECT DISTINCT ON (reading_id)
        reading.*, co2_kg_per_mwh, is_carbon_free, version_no IS NOT NULL AS fuel_listed
    FROM $latest_generation AS reading
    LEFT JOIN factor_versions AS factor
        ON factor.fuel_type = reading.fuel_type AND valid_from <= hour_utc
    ORDER BY valid_from DESC, version_no DESC
)
FROM $intensity_of_factored
