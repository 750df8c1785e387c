"""Jobs that build and refresh the summary tables."""
