"""Reading source tables and extracts; publishing and reading warehouse tables."""

from starmart.sources.catalog import Warehouse, read_back_sql
from starmart.sources.extracts import SOURCES, SourceSpec, read_extract
from starmart.sources.tables import SOURCE_TABLES, read_source

__all__ = ["Warehouse", "read_back_sql", "SOURCES", "SourceSpec", "read_extract",
           "SOURCE_TABLES", "read_source"]
