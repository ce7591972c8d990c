"""Access to the landed operational tables.

Every table is one Parquet dataset ``<root>/<name>.parquet`` whose cells are the
text exactly as typed.  Nothing is read eagerly: each job selects the columns it
needs and Catalyst prunes the scan (``ReadSchema``) and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The landed tables the jobs read.
TABLE_NAMES = (
    "leads", "legacy_sales", "assignments", "order_list", "dispatch", "calls",
    "call_snapshots", "crm_export", "waybills", "tracking_payloads",
    "agent_roster", "product_vendors", "past_leads", "tracked_dispatch", "sheet_exports",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from ``root``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy handle on the tables below one root folder.

    ``Tables(spark, root).leads`` returns the leads DataFrame; the scan itself
    only happens when an action runs, and only for the columns used.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def schema_of(self, name: str):
        return self.read(name).schema

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.read(name)
        raise AttributeError(name)
