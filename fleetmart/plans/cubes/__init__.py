"""Multidimensional analysis of flights, outages and reports."""
