"""Storage I/O for input tables, scratch space, raw files and published tables."""
