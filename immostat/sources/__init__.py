"""Sources and sinks: stored tables, raw CSV deliveries and table writes."""

from immostat.sources.csv import read_indicator_csv, read_sales_csv
from immostat.sources.store import (
    KeyViolation,
    append_rows,
    read_versioned,
    replace_table,
    upsert,
    write_versioned,
)
from immostat.sources.tables import (
    read_check_log,
    read_indicator_staging,
    read_requests,
    read_sales,
    table_path,
)

__all__ = [
    "KeyViolation",
    "append_rows",
    "read_check_log",
    "read_indicator_csv",
    "read_indicator_staging",
    "read_requests",
    "read_sales",
    "read_sales_csv",
    "read_versioned",
    "replace_table",
    "table_path",
    "upsert",
    "write_versioned",
]
