SELECT region, date_utc, start_hour_utc, mean_co2_kg_per_mwh
FROM $windows_up_to_six_hours
WHERE window_hours = 3 AND is_complete
