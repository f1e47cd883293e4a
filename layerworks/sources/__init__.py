"""Reading and writing layer tables stored as Parquet directories."""

from layerworks.sources.tables import (
    Lake,
    SchemaConflict,
    append_evolve,
    overwrite_enforce,
    overwrite_evolve,
    partitioned_write,
    read_table,
    scan_parquet,
    sized_write,
    table_exists,
    work_root,
)

__all__ = [
    "Lake",
    "SchemaConflict",
    "append_evolve",
    "overwrite_enforce",
    "overwrite_evolve",
    "partitioned_write",
    "read_table",
    "scan_parquet",
    "sized_write",
    "table_exists",
    "work_root",
]
