"""Data quality checks for the feed and the stored tables, and jobs that repair or update them."""
