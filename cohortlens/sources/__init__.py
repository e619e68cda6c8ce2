"""Readers and writers: the record tables, delivered text exports, and work tables."""

from cohortlens.sources.tables import (
    RECORD_SCHEMAS,
    load_table,
    load_tables,
)
from cohortlens.sources.extract import (
    EXTRACT_TEXT_SCHEMA,
    read_extract,
    read_extract_csv,
    type_extract,
)
from cohortlens.sources.store import materialize, work_dir, write_table

__all__ = [
    "RECORD_SCHEMAS",
    "load_table",
    "load_tables",
    "EXTRACT_TEXT_SCHEMA",
    "read_extract",
    "read_extract_csv",
    "type_extract",
    "materialize",
    "work_dir",
    "write_table",
]
