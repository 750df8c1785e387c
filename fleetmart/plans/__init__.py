"""Jobs and reports, grouped by subject area.

Each is a function that takes a SparkSession and the source extracts directory, and returns a
DataFrame. Jobs that write tables also take ``output``, the warehouse root path. If it is
omitted, the job writes to a new location in the cluster's shared directory.
"""
