"""Default parameter values for the built-in queries."""

COMPANY = "7204418"
KEYWORD = "capital"
FIRST_DAY = "2016-01-01"
LAST_DAY = "2016-12-31"
