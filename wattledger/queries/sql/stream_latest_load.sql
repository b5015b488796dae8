FROM $latest_load
