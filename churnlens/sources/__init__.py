"""Sources and sinks: Parquet and CSV tables, JSON reports, saved models."""

from churnlens.sources.tables import ORDER_COLS, read_csv, read_table, table_path, write_csv

__all__ = ["ORDER_COLS", "read_csv", "read_table", "table_path", "write_csv"]
