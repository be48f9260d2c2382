"""Reading event data (stored tables, delivered CSV files, raw lines) and writing results."""
