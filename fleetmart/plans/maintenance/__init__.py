"""Maintenance analyses: outages, defects and planned work."""
