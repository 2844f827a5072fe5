"""Declarative table specs, from which Spark schemas, casts, checks and descriptions are derived."""
