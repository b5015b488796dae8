FROM $facility_emissions_daily
