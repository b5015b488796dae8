FROM $land_facility_load
