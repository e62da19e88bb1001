"""Row-level operators over decoded change records.

A change record (see :mod:`cellmirror.functions.envelope`) names its source
database and table, an operation in ``record_type`` and the changed columns
as an array of ``fields``.  Updates list every sent column twice, the new
value first and the old value second.

All operators here are narrow: they are projections and filters evaluated
per record (array functions for row keys, generators for cells), so they
pipeline with the scan and never shuffle.  Outputs that must have one row
per message call :func:`distinct_messages`; a message landed twice is an
identical row, so this is a plain ``distinct`` whose partial step runs
before the shuffle.  The state fold does not need it: folding the same
mutation twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_CHANGE_TYPES = ("insert", "update", "delete")
PUT_TYPES = ("insert", "update")
POSITION = ["kafka_partition", "kafka_offset"]

def _no_bytes() -> Column:
    return F.unhex(F.lit(""))


def distinct_messages(records: DataFrame) -> DataFrame:
    """One row per (partition, offset); copies landed twice are identical rows."""
    return records.distinct()


def filter_change_types(records: DataFrame, types: Iterable[str] = ROW_CHANGE_TYPES) -> DataFrame:
    """Keep row changes; the match is case-sensitive, as the feed sends them."""
    return records.where(F.col("record_type").isin(list(types)))


def filter_change_tables(records: DataFrame, table_names: Iterable[str]) -> DataFrame:
    """Keep changes to the given table names, ignoring case and database."""
    names = [n.lower() for n in table_names]
    return records.where(F.lower("table_name").isin(names))


def seq_of(record_id: Column) -> Column:
    """Commit-order sequence number: the record id read as a 64-bit number."""
    return record_id.try_cast("long")


def commit_time(ts_text: Column) -> Column:
    """Commit time of a record (epoch seconds as text) as a timestamp."""
    return F.timestamp_seconds(ts_text.try_cast("long"))


def image_fields(fields: Column, record_type: Column, image: int) -> Column:
    """The field list of one row image.

    Updates interleave the images (new at even positions, old at odd ones);
    every other record type carries one image and keeps all fields.
    """
    if image not in (0, 1):
        raise ValueError("image must be 0 (new row) or 1 (old row)")
    picked = F.filter(fields, lambda f, i: i % 2 == image)
    return F.when(record_type == "update", picked).otherwise(fields)


def has_named_key(primary: Column) -> Column:
    """True when ``primary`` holds a non-white-space character."""
    return F.coalesce(primary.rlike(r"\S"), F.lit(False))


def concat_values(fields: Column) -> Column:
    """Concatenation of the fields' raw values, in array order, no separator."""
    return F.aggregate(fields, _no_bytes(), lambda acc, f: F.concat(acc, F.coalesce(f["value"], _no_bytes())))


def change_row_key(fields: Column, primary: Column) -> Column:
    """Row key of an image: its primary-key fields, or all fields when no key is named."""
    key_fields = F.when(has_named_key(primary), F.filter(fields, lambda f: f["isPrimary"])).otherwise(fields)
    return concat_values(key_fields)


def named_cells(fields: Column) -> Column:
    """``array<struct<qualifier, value>>`` with lower-cased field names, in array order."""
    return F.transform(fields, lambda f: F.struct(F.lower(f["fieldname"]).alias("qualifier"), f["value"].alias("value")))


def keep_last_names(cells: Column) -> Column:
    """Drop cells whose name occurs again later in the array: the last one wins.

    ``cells`` should be a column reference (not an expression) so it is
    computed once.  Arrays without repeated names are returned as they are.
    """
    names = F.transform(cells, lambda c: c["qualifier"])
    backwards = F.reverse(names)
    n = F.size(cells)
    deduped = F.filter(cells, lambda c, i: F.array_position(backwards, c["qualifier"]) == n - i)
    return F.when(F.size(F.array_distinct(names)) == n, cells).otherwise(deduped)


def complete(records: DataFrame) -> Column:
    return F.col("db").isNotNull() & F.col("table_name").isNotNull() & F.col("fields").isNotNull()


def incomplete_reason() -> Column:
    return (
        F.when(F.col("db").isNull(), "missing_db")
        .when(F.col("table_name").isNull(), "missing_table")
        .when(F.col("fields").isNull(), "missing_fields")
    )


def to_mutations(records: DataFrame, image: int = 0) -> tuple[DataFrame, DataFrame]:
    """Flatten row changes into record-level mutations, and set aside incomplete ones.

    Returns ``(mutations, quarantine)``.  ``mutations`` has one row per input
    record: position, ``record_id``, ``seq``, ``db``, ``table_name``,
    ``namespace`` and ``target`` (both lower-cased), ``op``, ``row_key``,
    ``old_key`` (the other image's key for updates, else NULL), ``cells`` and
    ``committed_at``.  ``quarantine`` holds records of a row-change type with
    NULL ``db``, ``table_name`` or ``fields``, with a ``reason``.
    """
    rows = filter_change_types(records)
    bad = rows.where(~complete(rows)).withColumn("reason", incomplete_reason())
    good = rows.where(complete(rows))
    imaged = good.select(
        *POSITION,
        "record_id",
        "db",
        "table_name",
        "record_type",
        "primary",
        "timestamp",
        image_fields(F.col("fields"), F.col("record_type"), image).alias("_new"),
        F.when(F.col("record_type") == "update", image_fields(F.col("fields"), F.col("record_type"), 1 - image)).alias("_old"),
    )
    keyed = imaged.select(
        *POSITION,
        "record_id",
        seq_of(F.col("record_id")).alias("seq"),
        "db",
        "table_name",
        F.lower("db").alias("namespace"),
        F.lower("table_name").alias("target"),
        F.col("record_type").alias("op"),
        change_row_key(F.col("_new"), F.col("primary")).alias("row_key"),
        change_row_key(F.col("_old"), F.col("primary")).alias("old_key"),
        named_cells(F.col("_new")).alias("_cells"),
        commit_time(F.col("timestamp")).alias("committed_at"),
    )
    cols = [c for c in keyed.columns if c not in ("_cells", "committed_at")]
    mutations = keyed.select(*cols, keep_last_names(F.col("_cells")).alias("cells"), "committed_at")
    return mutations, bad


def explode_cells(mutations: DataFrame) -> DataFrame:
    """One row per mutation and named cell (deletes carry their cells too)."""
    return mutations.select(
        *[c for c in mutations.columns if c != "cells"], F.inline("cells")
    )


# a row marker outranks every field position of its own record
MARKER_POS = 1 << 30


def _events_from(rows: DataFrame, items: str, image: int | None, name: Column, value: Column) -> DataFrame:
    """Explode per-record ``items`` into fold events without higher-order functions.

    ``rows`` has ``namespace, table_name, seq, op, row_key, old_key`` and the
    array column ``items``.  Puts come from the items (when ``image`` is given,
    only those of that image of an update); a delete adds a row marker, and an
    update whose old key differs adds a marker on the old key.  Each event's
    ``pos`` (its position in the record) breaks ties within one ``seq``, so the
    last field of a repeated name wins.
    """
    ex = rows.where(F.col("seq").isNotNull() & F.col("row_key").isNotNull()).select(
        "namespace", "table_name", "seq", "op", "row_key", "old_key", F.posexplode_outer(items).alias("pos", "it")
    )
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    in_image = F.lit(True) if image is None else ((F.col("op") != "update") | (F.col("pos") % 2 == image))

    def event(key: Column, qualifier: Column, val: Column, kind: str, pos: Column) -> Column:
        return F.struct(
            key.alias("row_key"),
            qualifier.cast("string").alias("qualifier"),
            val.cast("binary").alias("value"),
            F.lit(kind).alias("kind"),
            pos.cast("int").alias("pos"),
        )

    marker = F.lit(MARKER_POS)
    events = F.array(
        F.when(
            F.col("op").isin(*PUT_TYPES) & F.col("it").isNotNull() & in_image & name.isNotNull(),
            event(F.col("row_key"), name, value, "put", F.col("pos")),
        ),
        F.when((F.col("op") == "delete") & first, event(F.col("row_key"), F.lit(None), F.lit(None), "delete_row", marker)),
        F.when(
            (F.col("op") == "update") & first & (F.col("old_key") != F.col("row_key")),
            event(F.col("old_key"), F.lit(None), F.lit(None), "delete_row", marker),
        ),
    )
    out = ex.select("namespace", "table_name", "seq", F.explode(events).alias("e")).where(F.col("e").isNotNull())
    return out.select("namespace", "table_name", "e.row_key", "e.qualifier", "e.value", "e.kind", "seq", "e.pos")


def mutation_events(mutations: DataFrame) -> DataFrame:
    """Events for the state fold from record-level mutations: puts per cell and row deletes.

    An update whose old image has another key also deletes the old key at the
    same ``seq``, so a key change does not leave the old row behind.
    Output: ``namespace, table_name, row_key, qualifier, value, kind, seq, pos``
    with ``kind`` in ``put`` / ``delete_row``.
    """
    rows = mutations.withColumnRenamed("table_name", "_source_table").withColumnRenamed("target", "table_name")
    return _events_from(rows, "cells", None, F.col("it.qualifier"), F.col("it.value"))


def fold_events(records: DataFrame, image: int = 0) -> DataFrame:
    """Fold events straight from change records, one pass over each field list.

    Equivalent to ``mutation_events(to_mutations(records)[0])`` but cells are
    exploded from the raw field list (the image is chosen by position and a
    repeated name is settled by ``pos`` in the fold), so only the row keys
    need array functions.
    """
    rows = filter_change_types(records)
    good = rows.where(complete(rows))
    keyed = good.select(
        F.lower("db").alias("namespace"),
        F.lower("table_name").alias("table_name"),
        seq_of(F.col("record_id")).alias("seq"),
        F.col("record_type").alias("op"),
        "fields",
        change_row_key(image_fields(F.col("fields"), F.col("record_type"), image), F.col("primary")).alias("row_key"),
        F.when(
            F.col("record_type") == "update",
            change_row_key(image_fields(F.col("fields"), F.col("record_type"), 1 - image), F.col("primary")),
        ).alias("old_key"),
    )
    return _events_from(keyed, "fields", image, F.lower(F.col("it.fieldname")), F.col("it.value"))
