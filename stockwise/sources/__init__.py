"""Readers and writers: legacy exports, headered CSV and relational databases."""

from stockwise.sources.exports import Exports, read_exports, read_table

__all__ = ["Exports", "read_exports", "read_table"]
