"""Jobs that ingest the extracts and load the two warehouses."""
