SELECT * EXCLUDE (window_hours)
FROM $cleaner_windows_by_duration
WHERE window_hours = 3
