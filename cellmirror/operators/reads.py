"""Range reads of a source table that keeps changing, and the states a row goes through.

A large table is read range by range while its change stream moves on.  Each
read is logged with the ids it covered and the positions of the stream before
and after it: ``first_id, last_id, before_record_id, after_record_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmirror.functions import codec
from cellmirror.operators.ordered import running
from cellmirror.operators.typed import parse_cell, typed_mutations
from cellmirror.sources.catalog import TableSpec


def with_covering_read(rows: DataFrame, id_: Column, reads: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``columns`` of the read whose range holds the row's ``id_``; they are NULL for ids that no read covers.

    Ranges don't overlap.  They are cut at multiples of their average width,
    which makes this a join on equal numbers.
    """
    width = F.col("last_id").cast("decimal(20,0)") - F.col("first_id") + 1
    step = int(reads.agg(F.coalesce(F.ceil(F.avg(width)), F.lit(1))).first()[0])
    block = lambda x: F.floor(x / F.lit(step).cast("decimal(20,0)")).cast("long")
    parts = reads.select(
        F.explode(F.sequence(block(F.col("first_id")), block(F.col("last_id")))).alias("_block"),
        F.struct("first_id", "last_id", *columns).alias("_read"),
    )
    numbered = rows.withColumn("_id", id_).withColumn("_block", block(F.col("_id")))
    inside = (numbered["_block"] == parts["_block"]) & F.col("_id").between(F.col("_read.first_id"), F.col("_read.last_id"))
    return numbered.join(parts, inside, "left").select(*rows.columns, *(F.col(f"_read.{c}").alias(c) for c in columns))


def row_changes(records: DataFrame, spec: TableSpec) -> DataFrame:
    """What each change does to a row of a table with one bigint key: ``_key, _seq, _at, _gone, _sets``.

    ``_at`` is the commit time, ``_gone`` says that the change removes the row,
    as an update to another key does with the old one, and ``_sets`` has a
    struct with a ``value`` for each column that it sets, else NULL.
    ``records`` are complete row changes of the table.
    """
    changes = typed_mutations(records, spec).where("seq IS NOT NULL")
    cell = lambda name: F.try_element_at(F.filter("cells", lambda c: c["qualifier"] == name.lower()), F.lit(1))
    sets = [
        F.when(~F.col("_row.gone") & cell(c.name).isNotNull(), F.struct(parse_cell(cell(c.name)["value"], spec, c.name).alias("value"))).alias(c.name)
        for c in spec.columns
    ]
    moved = (F.col("op") == "update") & (F.col("old_key") != F.col("row_key"))
    touched = F.array(
        F.struct(F.col("row_key").alias("key"), (F.col("op") == "delete").alias("gone")),
        F.when(moved, F.struct(F.col("old_key").alias("key"), F.lit(True).alias("gone"))),
    )
    rows = changes.select("seq", "committed_at", "cells", F.explode(touched).alias("_row")).where("_row.key IS NOT NULL")
    key = codec.bytes_to_long(F.col("_row.key")).alias("_key")
    return rows.select(key, F.col("seq").alias("_seq"), F.col("committed_at").alias("_at"), F.col("_row.gone").alias("_gone"), F.struct(*sets).alias("_sets"))


def running_states(changes: DataFrame, names: list[str], order: list[str]) -> DataFrame:
    """The state of each row after each change, in ``order``: ``_alive``, ``_removed`` (ever) and ``_state``.

    ``changes`` are those of :func:`row_changes`, which may be mixed with rows
    that change nothing and ask for the state at their place (``_seq`` NULL).
    ``_state`` has a struct with a ``value`` for each of ``names``, or NULL if no
    change has set the column since the last removal.
    """
    specs = {"_put": ("max", F.when(~F.col("_gone"), F.col("_seq"))), "_cut": ("max", F.when(F.col("_gone"), F.col("_seq")))}
    for i, name in enumerate(names):
        new = F.col("_sets")[name]
        specs[f"_value{i}"] = ("max", F.when(new.isNotNull(), F.struct("_seq", new["value"].alias("value"))))
    states = running(changes, ["_key"], order, specs)
    since = lambda seq: seq.isNotNull() & (F.col("_cut").isNull() | (seq > F.col("_cut")))
    now = lambda v: F.when(since(F.col(f"{v}._seq")), F.struct(F.col(f"{v}.value").alias("value")))
    state = F.struct(*(now(f"_value{i}").alias(name) for i, name in enumerate(names)))
    states = states.withColumns({"_alive": since(F.col("_put")), "_removed": F.col("_cut").isNotNull(), "_state": state})
    return states.drop("_put", "_cut", *(f"_value{i}" for i in range(len(names))))
