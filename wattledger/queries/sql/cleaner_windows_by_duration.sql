SELECT
    region,
    date_utc,
    window_hours,
    first(start_hour_utc ORDER BY mean_co2_kg_per_mwh, start_hour_utc) AS best_start_hour_utc,
    min(mean_co2_kg_per_mwh) AS best_co2_kg_per_mwh,
    min(mean_co2_kg_per_mwh) FILTER (start_hour_utc::TIME = '18:00:00') AS baseline_co2_kg_per_mwh,
    window_hours::DOUBLE AS job_energy_mwh,
    window_hours * (baseline_co2_kg_per_mwh - best_co2_kg_per_mwh) AS illustrative_co2_difference_kg
FROM $windows_up_to_six_hours
WHERE is_complete
GROUP BY region, date_utc, window_hours
