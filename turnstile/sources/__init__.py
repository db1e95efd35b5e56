"""Readers for the source tables and writers for the published tables."""

from turnstile.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
