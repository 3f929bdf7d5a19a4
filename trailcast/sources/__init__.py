"""Readers for the landed tables and raw CSV files, and where results are written."""

from trailcast.sources.tables import TableSet, require_columns
from trailcast.sources.versions import VersionedTable

__all__ = ["TableSet", "VersionedTable", "require_columns"]
