"""Readers: stored tables, CSV files with inferred or declared types, and raw CSV lines."""

from tablecheck.sources.tables import load_table

__all__ = ["load_table"]
