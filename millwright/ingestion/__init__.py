"""Ingest source files into staging. Each file is loaded atomically, exactly once, and with an audit row."""
