"""Data quality checks, and monitors for missing or invalid data."""
