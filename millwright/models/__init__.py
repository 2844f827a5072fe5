"""The six warehouse models: current records, their enrichment, and the three marts."""
