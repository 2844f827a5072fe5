"""Incremental table updates that write only the rows changed by each batch."""
