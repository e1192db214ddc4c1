"""Typed scans of the raw tables and of their saved JSON bodies."""

from wagerlens.sources.tables import read_table

__all__ = ["read_table"]
