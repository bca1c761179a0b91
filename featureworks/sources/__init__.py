"""Readers for the project's tables and for raw listing deliveries."""

from featureworks.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
