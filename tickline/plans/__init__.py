"""Batch jobs that read inputs, write tables and report data quality checks."""
