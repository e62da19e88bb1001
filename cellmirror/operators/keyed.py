"""Keyed reads and writes over versioned cells.

A keyed target holds cells ``(namespace, table_name, row_key, family,
qualifier, value)`` with a version and a kind: ``put``, or a marker that masks
cells up to its version: one (``delete_cell``), those of one family of a row
(``delete_family``) or the whole row (``delete_row``).  :func:`cell_events` reads a cell
dump in the wide-column layout (``cell_type`` = ``Put`` / ``DeleteColumn`` /
``DeleteFamily``, version = ``cell_ts``) into that form; the state is then
the fold of :mod:`cellmirror.operators.fold`.

Key predicates (one key, a key range, a set of keys) are applied to the
events *before* folding: the fold is per row, so this is exact, and it lets
the Parquet scan skip row groups by ``row_key`` statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmirror.operators.fold import DELETE_CELL, DELETE_FAMILY, DELETE_ROW, PUT, resolve

ROW = ["namespace", "table_name", "row_key"]
CELL_KINDS = {"Put": PUT, "DeleteColumn": DELETE_CELL, "DeleteFamily": DELETE_FAMILY}


def cell_events(cells: DataFrame) -> DataFrame:
    """Events of a wide-column cell dump; target names are lower-cased."""
    kind = F.lit(None).cast("string")
    for name, k in CELL_KINDS.items():
        kind = F.when(F.col("cell_type") == name, F.lit(k)).otherwise(kind)
    return cells.select(
        F.lower("namespace").alias("namespace"),
        F.lower("table_name").alias("table_name"),
        "row_key",
        "family",
        F.when(kind != DELETE_FAMILY, F.col("qualifier")).alias("qualifier"),
        F.when(kind == PUT, F.col("value")).alias("value"),
        kind.alias("kind"),
        F.col("cell_ts").alias("seq"),
    ).where(F.col("kind").isNotNull())


def for_target(cells: DataFrame, namespace: str, table: str) -> DataFrame:
    """Cells of one target, names compared in lower case."""
    return cells.where((F.lower("namespace") == namespace.lower()) & (F.lower("table_name") == table.lower()))


def row_state(events: DataFrame, version: str = "seq") -> DataFrame:
    """Live cells of versioned events and the delete markers still needed.

    A cell is named by family and qualifier; a family marker has no qualifier, a row marker neither.
    """
    cell = F.when(F.col("kind") != DELETE_ROW, F.struct("family", "qualifier"))
    state = resolve(events.select(*ROW, cell.alias("qualifier"), "value", "kind", version), ROW, version, families=True)
    return state.select(*ROW, "qualifier.family", "qualifier.qualifier", "value", "kind", version)


def live_cells(events: DataFrame) -> DataFrame:
    """Live cells of versioned events: ``ROW + family, qualifier, value, seq``."""
    return row_state(events).where(F.col("kind") == PUT).drop("kind")


def keyed_scan(cells: DataFrame, namespace: str, table: str) -> DataFrame:
    """Every live cell of a target."""
    return live_cells(cell_events(for_target(cells, namespace, table)))


def key_range(row_key: Column, start: bytes | None, stop: bytes | None) -> Column:
    """``start <= row_key < stop`` in unsigned byte order; an empty bound is open."""
    cond = F.lit(True)
    if start:
        cond = cond & (row_key >= F.lit(bytearray(start)))
    if stop:
        cond = cond & (row_key < F.lit(bytearray(stop)))
    return cond


def keyed_range_scan(cells: DataFrame, namespace: str, table: str, start: bytes | None, stop: bytes | None) -> DataFrame:
    """Live cells of the rows whose key falls in ``[start, stop)``."""
    scoped = for_target(cells, namespace, table).where(key_range(F.col("row_key"), start, stop))
    return live_cells(cell_events(scoped))


def keyed_get(cells: DataFrame, namespace: str, table: str, row_key: bytes) -> DataFrame:
    """Live cells of one row; empty if the key is absent or deleted."""
    scoped = for_target(cells, namespace, table).where(F.col("row_key") == F.lit(bytearray(row_key)))
    return live_cells(cell_events(scoped))


def keyed_multi_get(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Answer key lookups: one row per request and live cell, one empty row per miss.

    ``requests`` has ``request_id, key_pos, namespace, table_name, row_key``;
    ``events`` are cell events of the targets.  Only the requested rows are
    folded: events are first cut to the requested keys with a semi join.
    """
    wanted = requests.select(
        F.lower("namespace").alias("namespace"), F.lower("table_name").alias("table_name"), "row_key"
    ).where(F.col("row_key").isNotNull()).distinct()
    hits = live_cells(events.join(wanted, ["namespace", "table_name", "row_key"], "left_semi"))
    req = requests.select(
        "request_id",
        "key_pos",
        F.lower("namespace").alias("namespace"),
        F.lower("table_name").alias("table_name"),
        "row_key",
    )
    joined = req.join(hits.drop("seq"), ["namespace", "table_name", "row_key"], "left")
    return joined.select(
        "request_id",
        "key_pos",
        F.col("qualifier").isNotNull().alias("found"),
        "qualifier",
        "value",
    )


def upsert(state: DataFrame, puts: DataFrame) -> DataFrame:
    """Apply put cells to a state: named cells are replaced, others stay, missing rows appear.

    ``state`` is live cells ``row_key, qualifier, value``; ``puts`` are
    ``row_key, qualifier, value, seq`` applied in ``seq`` order.  Every put
    is newer than the state.  Applying a put twice changes nothing.
    """
    base = state.select("row_key", "qualifier", "value", F.lit(0).alias("_src"), F.lit(None).cast("long").alias("seq"))
    new = puts.select("row_key", "qualifier", "value", F.lit(1).alias("_src"), "seq")
    both = base.unionByName(new)
    out = both.groupBy("row_key", "qualifier").agg(F.max(F.struct("_src", "seq", "value")).alias("last"))
    return out.select("row_key", "qualifier", F.col("last.value").alias("value"))


def delete_rows(state: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove whole rows for the given keys; absent or repeated keys are harmless."""
    return state.join(keys.select("row_key"), "row_key", "left_anti")
