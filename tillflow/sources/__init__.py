"""Sources and sinks: landed table reads, declared schemas, materialized tables and landing batches."""

from tillflow.sources.tables import RAW_TABLES, RawTables, TableStore, checkpoint_root

__all__ = ["RAW_TABLES", "RawTables", "TableStore", "checkpoint_root"]
