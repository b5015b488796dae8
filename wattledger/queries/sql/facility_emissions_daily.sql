WITH hourly AS $facility_emissions_hourly
FROM $days_of_hourly
