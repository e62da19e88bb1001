"""Folding versioned cell events into the current state of keyed rows.

This is the one rule every keyed read and every change application uses:

* an event is a ``put`` of one cell, a ``delete_cell`` marker for one cell, a
  ``delete_family`` marker for one family of a row, or a ``delete_row`` marker
  for a whole row, each with a version (``seq``);
* a put is masked by a marker that covers its cell with a version greater than
  or equal to its own;
* a cell's value is its unmasked put with the highest version.

The plan is two exchanges on already-reduced data, whatever the skew:

1. aggregate per ``(row, qualifier)`` (partial aggregation runs before the
   shuffle, so a hot row sends one partial result per task, not all its
   events) giving the last put and the last cell marker;
2. a window over ``row`` takes the last row marker and masks older puts.
   After step 1 a row has at most one entry per qualifier plus one marker,
   so even the hottest row is a handful of entries.

Because the rule only takes maxima, applying the same event twice, in any
order or batch split, gives the same state: redelivered changes need no
separate de-duplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PUT = "put"
DELETE_ROW = "delete_row"
DELETE_CELL = "delete_cell"
DELETE_FAMILY = "delete_family"


def resolve(events: DataFrame, row_keys: Sequence[str], version: str = "seq", families: bool = False) -> DataFrame:
    """Compact ``events`` to the live cells plus the markers still needed.

    ``events`` has ``row_keys``, ``qualifier`` (NULL for row markers),
    ``value``, ``kind`` and ``version``.  The result has the same columns:
    one ``put`` row per live cell (with the version that set it), one
    ``delete_row`` row per row that has row deletes (with the highest one)
    and one row per cell or family marker that no wider marker covers.
    Feeding the result back in with later events gives the same state as
    folding the full history.

    With ``families``, ``qualifier`` is a struct of ``family`` and
    ``qualifier``, and a ``delete_family`` marker has its family alone.
    """
    keys = list(row_keys)
    value_type = events.schema["value"].dataType
    latest = lambda kind: F.max(F.when(F.col("kind") == kind, F.col(version)))
    per_cell = events.groupBy(*keys, "qualifier").agg(
        F.max(F.when(F.col("kind") == PUT, F.struct(F.col(version).alias("v"), F.col("value").alias("value")))).alias("last_put"),
        latest(DELETE_CELL).alias("cell_deleted"),
        latest(DELETE_ROW).alias("row_deleted"),
        *([latest(DELETE_FAMILY).alias("family_marked")] if families else []),
    )
    wider = ["row_deleted"]
    if families:
        of_family = Window.partitionBy(*keys, "qualifier.family")
        per_cell = per_cell.withColumn("family_deleted", F.max("family_marked").over(of_family))
        wider.append("family_deleted")
    masked = per_cell.withColumn("row_deleted", F.max("row_deleted").over(Window.partitionBy(*keys)))
    above = F.greatest(*wider) if families else F.col("row_deleted")
    newer = lambda mark, than: mark.isNotNull() & (than.isNull() | (mark > than))
    live = newer(F.col("last_put.v"), F.greatest(*wider, "cell_deleted"))

    def marker(kind: str, mark: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(mark).alias("v"), F.lit(None).cast(value_type).alias("value"))

    entries = [
        F.when(live, F.struct(F.lit(PUT).alias("kind"), F.col("last_put.v").alias("v"), F.col("last_put.value").alias("value"))),
        F.when(F.col("qualifier").isNull() & F.col("row_deleted").isNotNull(), marker(DELETE_ROW, "row_deleted")),
        F.when(F.col("qualifier").isNotNull() & newer(F.col("cell_deleted"), above) & ~live, marker(DELETE_CELL, "cell_deleted")),
    ]
    if families:
        entries.append(F.when(newer(F.col("family_marked"), F.col("row_deleted")), marker(DELETE_FAMILY, "family_marked")))
    out = masked.select(*keys, "qualifier", F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull())
    return out.select(*keys, "qualifier", "e.value", "e.kind", F.col("e.v").alias(version))


def resolve_events(events: DataFrame, row_keys: Sequence[str]) -> DataFrame:
    """:func:`resolve` for events ordered by ``(seq, pos)``; the output keeps ``seq``.

    ``pos`` orders events of one record (a later field of a repeated name
    wins); events without it count as position 0.
    """
    pos = F.col("pos") if "pos" in events.columns else F.lit(0)
    versioned = events.withColumn("_version", F.struct(F.col("seq").alias("seq"), pos.cast("int").alias("pos")))
    state = resolve(versioned.drop("seq", "pos"), row_keys, "_version")
    return state.withColumn("seq", F.col("_version.seq")).drop("_version")


def live_cells(events: DataFrame, row_keys: Sequence[str], version: str = "seq") -> DataFrame:
    """Live cells only: ``row_keys, qualifier, value, version``."""
    state = resolve(events, row_keys, version)
    return state.where(F.col("kind") == PUT).drop("kind")
