FROM facility_load
WHERE (load_kwh < 0) IS NOT TRUE
