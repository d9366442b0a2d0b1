"""Metric and lookup plans over the source tables, and whole cohort jobs."""
