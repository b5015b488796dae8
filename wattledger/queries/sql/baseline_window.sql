FROM $complete_windows
WHERE start_hour_utc::TIME = '18:00:00'
