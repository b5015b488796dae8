WITH factored AS $join_fuel_factors
FROM $intensity_of_factored
