"""Per-visitor analytics. Data is skewed (one bot can be a third of the log), so no job sorts all of a visitor's rows."""
