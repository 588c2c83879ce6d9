"""Reusable DataFrame transformations for keys, events, features, packing and data quality checks."""
