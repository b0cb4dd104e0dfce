"""ETL jobs that load raw archives, log files and lookup data into the stored tables."""
