FROM $facility_emissions_daily
WHERE facility_id = 'S0000000' AND date_utc = DATE '2025-03-26'
