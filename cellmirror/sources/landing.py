"""Tables landed as Parquet in one folder, one ``<name>.parquet`` per table.

This is the layout the jobs in :mod:`cellmirror.plans` read: the source
catalog, typed snapshots of source tables, the landed change records and
raw change messages, consumer offset commits, cell dumps of keyed targets
and key lookup batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Landing:
    """Access to the tables landed in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    # the tables of a replication workload
    def catalog_tables(self) -> DataFrame:
        return self.table("src_catalog_tables")

    def catalog_columns(self) -> DataFrame:
        return self.table("src_catalog_columns")

    def change_records(self) -> DataFrame:
        return self.table("change_records")

    def change_messages(self) -> DataFrame:
        return self.table("change_messages")

    def consumer_commits(self) -> DataFrame:
        return self.table("consumer_commits")

    def replica_cells(self) -> DataFrame:
        return self.table("replica_cells")

    def lookup_requests(self) -> DataFrame:
        return self.table("lookup_requests")

    def source_table(self, db: str, table: str) -> DataFrame:
        """Typed snapshot of ``db.table``, landed as ``<db>_<table>``."""
        return self.table(f"{db.lower()}_{table.lower()}")

