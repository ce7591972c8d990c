"""Reading landed tables and writing report outputs."""

from souqline.sources.tables import Tables, read_table
from souqline.sources.sinks import (
    append_partitions,
    export_csv,
    route_name,
    write_routed,
    write_snapshot,
)

__all__ = [
    "Tables",
    "read_table",
    "append_partitions",
    "export_csv",
    "route_name",
    "write_routed",
    "write_snapshot",
]
