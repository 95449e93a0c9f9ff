"""Cohort analysis of customer retention and revenue."""
