"""Data quality checks for missing, duplicate, late or out-of-order data."""
