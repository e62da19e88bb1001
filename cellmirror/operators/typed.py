"""Typed views of keyed rows: row keys from typed columns, change cells retyped.

Snapshots store typed bytes while change feeds send each value as text.  To
make the two meet under one row key, change values are parsed by the
column's catalog type (:func:`parse_cell`) and row keys are built from the
typed values on both sides (:func:`typed_row_key`); :func:`merge_snapshot`
then folds the changes and joins them with the typed snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellmirror.functions import codec
from cellmirror.functions.sqltypes import TEXT_TYPES, parse_text_value
from cellmirror.operators import changes as ch
from cellmirror.operators.fold import DELETE_ROW, PUT, resolve_events
from cellmirror.sources.catalog import SourceColumn, TableSpec


def _no_bytes() -> Column:
    return F.unhex(F.lit(""))


def row_key_of(parts: Sequence[Column]) -> Column:
    """Separator-free key: the parts' bytes concatenated, NULL parts skipped."""
    return F.concat(*[F.coalesce(p, _no_bytes()) for p in parts]) if parts else _no_bytes()


def length_prefixed_key(parts: Sequence[Column]) -> Column:
    """Collision-free key: each part preceded by its length as a 4-byte int, -1 for NULL."""
    framed = [
        F.when(p.isNull(), F.unhex(F.lit("FFFFFFFF"))).otherwise(F.concat(codec.int_bytes(F.octet_length(p)), p))
        for p in parts
    ]
    return F.concat(*framed) if framed else _no_bytes()


def typed_row_key(spec: TableSpec, columns: dict[str, Column] | None = None, length_prefixed: bool = False) -> Column:
    """Row key of typed rows: the encoded key columns, or all columns for a keyless table."""
    get = (lambda n: columns[n.lower()]) if columns is not None else (lambda n: F.col(n))
    parts = [codec.encode_value(get(n), spec.column(n).spark_type) for n in spec.row_key_columns]
    return length_prefixed_key(parts) if length_prefixed else row_key_of(parts)


def parse_cell(raw: Column, spec: TableSpec, name: str) -> Column:
    col = spec.column(name)
    return parse_text_value(raw, col.data_type, col.column_type).cast(col.spark_type)


def retyped(raw: Column, column: SourceColumn) -> tuple[Column, Column]:
    """A change value in the bytes a snapshot stores, and whether its text could be read.

    Empty text is NULL except in text columns; unreadable text gives NULL and false.
    """
    parsed = parse_text_value(raw, column.data_type, column.column_type).cast(column.spark_type)
    readable = parsed.isNotNull()
    if column.data_type.lower() not in TEXT_TYPES:
        readable = readable | (F.octet_length(raw) == 0)
    encode = lambda value: codec.encode_value(value, column.spark_type)
    # the text of a time uses its value many times over, and each use would parse the change value again
    encoded = F.transform(F.array(parsed), encode)[0] if isinstance(column.spark_type, T.TimestampType) else encode(parsed)
    return encoded, F.coalesce(readable, F.lit(False))


def retyped_cell(qualifier: Column, raw: Column, spec: TableSpec, unreadable: str = "keep") -> tuple[Column, Column]:
    """:func:`retyped` by the column that ``qualifier`` names; other cells keep their bytes, with false.

    Text that can't be read is kept as well, or set to NULL if ``unreadable`` is ``null``.
    """
    value, typed = F.lit(None).cast("binary"), F.lit(False)
    for c in spec.columns:
        named, (new, readable) = qualifier == c.name.lower(), retyped(raw, c)
        value, typed = F.when(named, new).otherwise(value), F.when(named, readable).otherwise(typed)
    typed = F.coalesce(typed, F.lit(False))
    kept = raw if unreadable == "keep" else F.when(~qualifier.isin(*(c.name.lower() for c in spec.columns)), raw)
    return F.when(typed, value).otherwise(kept), typed


def _key_value(fields: Column, name: str) -> Column:
    """Raw value of the last field named ``name`` (case ignored) in a field list."""
    named = F.filter(fields, lambda f: F.lower(f["fieldname"]) == name.lower())
    return F.try_element_at(named, F.lit(-1))["value"]


def _image_key(fields: Column, spec: TableSpec) -> Column:
    typed = {
        n.lower(): parse_cell(F.when(F.size(fields) > 0, _key_value(fields, n)), spec, n) for n in spec.row_key_columns
    }
    key = typed_row_key(spec, typed)
    if spec.keyless:
        return key
    complete = F.lit(True)
    for v in typed.values():
        complete = complete & v.isNotNull()
    return F.when(complete, key)


def typed_mutations(records: DataFrame, spec: TableSpec, image: int = 0) -> DataFrame:
    """Record-level mutations of one table, keyed by the typed row key.

    ``records`` are complete row changes of the table.  Only cells of
    catalogued columns are kept; their values stay raw text bytes.
    Output: ``seq, op, row_key, old_key, cells`` plus ``record_id``.
    """
    names = [c.name.lower() for c in spec.columns]
    imaged = records.select(
        *ch.POSITION,
        "record_id",
        "record_type",
        "db",
        "table_name",
        "timestamp",
        ch.image_fields(F.col("fields"), F.col("record_type"), image).alias("_new"),
        F.when(
            F.col("record_type") == "update", ch.image_fields(F.col("fields"), F.col("record_type"), 1 - image)
        ).alias("_old"),
    )
    keyed = imaged.select(
        *ch.POSITION,
        "record_id",
        ch.seq_of(F.col("record_id")).alias("seq"),
        F.col("record_type").alias("op"),
        _image_key(F.col("_new"), spec).alias("row_key"),
        F.when(F.col("_old").isNotNull(), _image_key(F.col("_old"), spec)).alias("old_key"),
        F.filter(ch.named_cells(F.col("_new")), lambda c: c["qualifier"].isin(*names)).alias("_cells"),
        ch.commit_time(F.col("timestamp")).alias("committed_at"),
        F.lower("db").alias("namespace"),
        F.lower("table_name").alias("target"),
    )
    cols = [c for c in keyed.columns if c != "_cells"]
    return keyed.select(*cols, ch.keep_last_names(F.col("_cells")).alias("cells"))


def _retyped_key(fields: Column, spec: TableSpec, unreadable: str) -> Column:
    """A snapshot's row key from an image's fields; NULL if a key column has no value."""
    parts = []
    for name in spec.row_key_columns:
        raw = _key_value(fields, name)
        value, readable = retyped(raw, spec.column(name))
        parts.append(F.when(readable, value).otherwise(raw if unreadable == "keep" else None))
    return row_key_of(parts) if spec.keyless else F.concat(*parts)


def retyped_events(records: DataFrame, spec: TableSpec, unreadable: str = "keep") -> tuple[DataFrame, DataFrame]:
    """Cell events of one table's complete row changes, keyed and encoded as its snapshot is.

    The catalog's key columns make the row key, whatever a record's
    ``primary`` says.  Also returns the records that cannot be applied, with
    a ``reason``: no value for a key column, or no usable record id.  For
    ``unreadable`` see :func:`retyped_cell`.
    """
    op, fields = F.col("record_type"), F.col("fields")
    keyed = records.withColumns(
        {
            "seq": ch.seq_of(F.col("record_id")),
            "row_key": _retyped_key(ch.image_fields(fields, op, 0), spec, unreadable),
            "old_key": F.when(op == "update", _retyped_key(ch.image_fields(fields, op, 1), spec, unreadable)),
            "_cells": ch.named_cells(ch.image_fields(fields, op, 0)),
        }
    )
    mutations = keyed.select(
        "table_name", F.lower("db").alias("namespace"), F.lower("table_name").alias("target"), "seq", op.alias("op"),
        "row_key", "old_key", ch.keep_last_names(F.col("_cells")).alias("cells"),
    )
    events = ch.mutation_events(mutations)
    reason = F.when(F.col("row_key").isNull(), "missing_key").when(F.col("seq").isNull(), "bad_record_id")
    unusable = keyed.withColumn("reason", reason).where("reason IS NOT NULL").select(*records.columns, "reason")
    return events.withColumn("value", retyped_cell(F.col("qualifier"), F.col("value"), spec, unreadable)[0]), unusable


def pivot_state(state: DataFrame, spec: TableSpec, keys: Sequence[str] = ("row_key",)) -> DataFrame:
    """One row per key of a resolved state: a tombstone flag and each column's raw cell."""
    put = F.col("kind") == PUT
    aggs = [
        F.max(F.col("kind") == DELETE_ROW).alias("_deleted"),
        F.max(put).alias("_has_put"),
    ]
    for c in spec.columns:
        aggs.append(F.max(F.when(put & (F.col("qualifier") == c.name.lower()), F.col("value"))).alias(f"_raw_{c.name}"))
    return state.groupBy(*keys).agg(*aggs)


def merge_snapshot(snapshot: DataFrame | None, changes: DataFrame, spec: TableSpec, dedupe_snapshot: bool = False) -> DataFrame:
    """Typed rows after a snapshot (every row a put at seq -1) and later changes.

    ``changes`` are complete row-change records of the table.  The snapshot
    is never exploded into cells: it joins, by row key, with the per-row
    result of folding the changes.  A snapshot row survives unless some
    change deleted its key; each column takes the newest live change cell,
    else the snapshot's value.
    """
    muts = typed_mutations(changes, spec)
    events = ch.mutation_events(muts)
    state = resolve_events(events.select("row_key", "qualifier", "value", "kind", "seq", "pos"), ["row_key"])
    pivot = pivot_state(state, spec)
    schema = spec.schema()
    if snapshot is None:
        base = None
    else:
        base = snapshot.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        base = base.withColumn("row_key", typed_row_key(spec)).withColumn("_in_snapshot", F.lit(True))
        if dedupe_snapshot:
            # rows sharing a key collapse to one; the greatest row wins, so reruns agree
            names = [f.name for f in schema.fields]
            best = base.groupBy("row_key").agg(F.max(F.struct(*names)).alias("_row"))
            base = best.select("row_key", *[F.col(f"_row.{n}").alias(n) for n in names], F.lit(True).alias("_in_snapshot"))
    if base is None:
        joined = pivot
        alive = F.lit(False)
        snap = {c.name: F.lit(None) for c in spec.columns}
    else:
        joined = base.join(pivot, "row_key", "full_outer")
        alive = F.coalesce(F.col("_in_snapshot"), F.lit(False)) & ~F.coalesce(F.col("_deleted"), F.lit(False))
        snap = {c.name: F.col(c.name) for c in spec.columns}
    out = []
    for c in spec.columns:
        raw = F.col(f"_raw_{c.name}")
        value = F.when(raw.isNotNull(), parse_cell(raw, spec, c.name)).when(alive, snap[c.name])
        out.append(value.cast(c.spark_type).alias(c.name))
    live = alive | F.coalesce(F.col("_has_put"), F.lit(False))
    return joined.where(live).select(*out)
