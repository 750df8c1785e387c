"""Reliability KPI reports."""
