"""Data sources and sinks: extracts, CSV files, databases and the warehouse."""
