"""Sources (archive tables) and sinks (published outputs)."""

from dayledger.sources.archive import Archive, read_table, table_path

__all__ = ["Archive", "read_table", "table_path"]
