"""Map reports: requests for a company's filings by country and city over a period."""
