"""End-to-end jobs: the model build with data quality checks, and the refresh that loads data before building."""
