"""Keyed reads and writes against a target's cell dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmirror.operators import changes as ch
from cellmirror.operators import keyed as kd
from cellmirror.plans.changes import all_mutations
from cellmirror.sources.landing import Landing

HOUSE_ACCOUNT = (999000000001).to_bytes(8, "big")


def keyed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every live cell of crm:accounts."""
    live = kd.keyed_scan(Landing(spark, folder).replica_cells(), "crm", "accounts")
    return live.select("row_key", "qualifier", "value", F.col("seq").alias("cell_ts"))


def keyed_range_scan(spark: SparkSession, folder: str, start: bytes = b"1", stop: bytes = b"2") -> DataFrame:
    """Live cells of crm:legacyimport rows with keys in ``[start, stop)``."""
    live = kd.keyed_range_scan(Landing(spark, folder).replica_cells(), "crm", "legacyimport", start, stop)
    return live.select("row_key", "qualifier", "value")


def keyed_get(spark: SparkSession, folder: str, key: bytes = HOUSE_ACCOUNT) -> DataFrame:
    """Live cells of one crm:accounts row."""
    live = kd.keyed_get(Landing(spark, folder).replica_cells(), "crm", "accounts", key)
    return live.select("qualifier", "value")


def keyed_multi_get(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every batch of key lookups against the keyed targets."""
    land = Landing(spark, folder)
    return kd.keyed_multi_get(land.lookup_requests(), kd.cell_events(land.replica_cells()))


def _legacy_mutations(spark: SparkSession, folder: str) -> DataFrame:
    m = all_mutations(Landing(spark, folder).change_records())
    return m.where((F.col("namespace") == "crm") & (F.col("target") == "legacyimport"))


def keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """crm:legacyimport after applying the feed's puts to its live cells."""
    land = Landing(spark, folder)
    state = kd.keyed_scan(land.replica_cells(), "crm", "legacyimport").select("row_key", "qualifier", "value")
    puts = ch.explode_cells(_legacy_mutations(spark, folder).where(F.col("op").isin(*ch.PUT_TYPES)))
    return kd.upsert(state, puts.select("row_key", "qualifier", "value", "seq"))


def keyed_delete(spark: SparkSession, folder: str) -> DataFrame:
    """crm:legacyimport without the rows the feed deletes."""
    land = Landing(spark, folder)
    state = kd.keyed_scan(land.replica_cells(), "crm", "legacyimport").select("row_key", "qualifier", "value")
    keys = _legacy_mutations(spark, folder).where(F.col("op") == "delete").select("row_key")
    return kd.delete_rows(state, keys)
