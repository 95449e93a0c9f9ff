"""Data quality reports for the raw layer."""
