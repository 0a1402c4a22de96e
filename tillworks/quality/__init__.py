"""Data quality checks for invalid, missing, duplicate and late-arriving data."""
