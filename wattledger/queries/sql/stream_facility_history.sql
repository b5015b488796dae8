FROM $facility_history_snapshot
