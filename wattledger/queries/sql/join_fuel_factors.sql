SELECT reading.*, co2_kg_per_mwh, is_carbon_free, factor.fuel_type IS NOT NULL AS fuel_listed
FROM $latest_generation AS reading
LEFT JOIN fuel_factors AS factor ON factor.fuel_type = reading.fuel_type
