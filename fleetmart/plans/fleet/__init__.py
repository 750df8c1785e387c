"""Aircraft master data: reading, reconciling and merging its sources."""
