"""Readers for the input tables and the nested volume documents."""

from scholarflow.sources.tables import read_table, read_volume_docs, table_path

__all__ = ["read_table", "read_volume_docs", "table_path"]
