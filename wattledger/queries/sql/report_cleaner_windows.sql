SELECT
    region,
    date_utc,
    best_start_hour_utc,
    floor(illustrative_co2_difference_kg * 100 + 0.5000001) / 100 AS difference_vs_18utc_kg
FROM $cleaner_windows
ORDER BY date_utc NULLS LAST, region NULLS LAST
