FROM $cleaner_windows
