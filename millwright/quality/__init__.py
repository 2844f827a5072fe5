"""Data quality checks that gate a build, and diagnostic reports on staged data."""
