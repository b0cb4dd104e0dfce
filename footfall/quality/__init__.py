"""Read-only data quality checks for the log, lookup tables and facts."""
