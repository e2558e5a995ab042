"""Sources and sinks: declared schemas, CSV and Parquet I/O, storage locations."""

from featurelake.sources.io import (
    date_between,
    read_csv,
    read_partitioned,
    read_table,
    write_partitioned,
    write_table,
)
from featurelake.sources.schemas import (
    FE_COLUMNS,
    GOLD_COLUMNS,
    GOLD_SCHEMA,
    SOURCE_SCHEMAS,
    SOURCE_TABLES,
)
from featurelake.sources.storage import checkpoint_root, fresh_location

__all__ = [
    "FE_COLUMNS", "GOLD_COLUMNS", "GOLD_SCHEMA", "SOURCE_SCHEMAS", "SOURCE_TABLES",
    "checkpoint_root", "date_between", "fresh_location", "read_csv",
    "read_partitioned", "read_table", "write_partitioned", "write_table",
]
