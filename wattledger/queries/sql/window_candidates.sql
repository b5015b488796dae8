SELECT * EXCLUDE (window_hours, is_complete)
FROM $windows_up_to_six_hours
WHERE window_hours = 3
