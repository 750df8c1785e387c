"""Reusable, domain-agnostic DataFrame operators that never read or write tables."""
