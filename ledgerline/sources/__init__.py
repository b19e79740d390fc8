"""Table readers and declared schemas."""

from ledgerline.sources.schemas import SCHEMAS
from ledgerline.sources.tables import nan_to_null, read_csv, read_stored, read_table, table_path

__all__ = ["SCHEMAS", "nan_to_null", "read_csv", "read_stored", "read_table", "table_path"]
