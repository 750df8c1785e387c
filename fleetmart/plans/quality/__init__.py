"""Constraint checks, data quality metrics and data cleansing."""
