"""Geographic analysis of visitors: totals by location, concentration and proximity."""
