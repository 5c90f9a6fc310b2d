"""Writers: text tuples, key-partitioned Parquet layouts and JDBC appends."""

from loglens.sinks.files import read_layout, read_tuples_text, read_written_layout, write_layout, write_tuples_text

__all__ = ["read_layout", "read_tuples_text", "read_written_layout", "write_layout", "write_tuples_text"]
