"""Reports for facility managers and maintenance planners, computed from the current records in staging tables."""
