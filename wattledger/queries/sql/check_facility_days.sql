SELECT facility_id, region, date_utc, observed_hours, matched_grid_hours
FROM $facility_emissions_daily
WHERE NOT (observed_hours = 24 AND matched_grid_hours = 24)
