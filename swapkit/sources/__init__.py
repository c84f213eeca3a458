"""Readers and writers: declared schemas, raw table loading, the cleaned store."""

from swapkit.sources.schemas import RAW_SCHEMAS
from swapkit.sources.tables import Tables

__all__ = ["RAW_SCHEMAS", "Tables"]
