"""Declared source schemas, table readers and table writers."""

from paceworks.sources.schemas import SCHEMAS
from paceworks.sources.tables import read_table, read_tables
from paceworks.sources.sinks import overwrite_partitions, overwrite_table, read_stored

__all__ = ["SCHEMAS", "read_table", "read_tables", "overwrite_table", "overwrite_partitions", "read_stored"]
