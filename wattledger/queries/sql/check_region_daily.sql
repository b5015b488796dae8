FROM $region_daily
WHERE NOT (
    observed_hours = 24
    AND generation_mwh > 0
    AND abs(generation_mwh * generation_weighted_co2_kg_per_mwh - estimated_co2_kg) <= 1e-6
)
