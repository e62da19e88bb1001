"""A reproducible shuffle into shards, by a Feistel permutation of row numbers."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmirror.llm.common import saved

ROUNDS = 6


def row_numbers(rows: DataFrame, key: str, count: int, part_rows: int = 50_000) -> DataFrame:
    """Add ``row_number``, 0 to ``count - 1``, in an order that depends on the rows' content alone.

    Rows fall into parts by a hash of ``key``.  Each part is numbered on its
    own, after the sizes of the parts before it.  Equal rows are
    interchangeable.
    """
    rows = rows.withColumn("part", F.pmod(F.xxhash64(*rows.columns), F.lit(count // part_rows + 1)))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.count("*").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("part").orderBy(key, *(c for c in rows.columns if c not in (key, "part")))
    rows = rows.withColumn("inside", F.row_number().over(order) - 1).join(parts, "part")
    return rows.withColumn("row_number", F.col("before") + F.col("inside")).drop("part", "inside", "before")


def _permute(df: DataFrame, name: str, side: int, seed: int, only: Column) -> DataFrame:
    """Apply the Feistel rounds to column ``name`` where ``only`` holds; a bijection of 0 to ``side**2 - 1``.

    A number is two digits to the base ``side``.  Each round adds a hash of
    one digit to the other.
    """
    df = df.withColumn("_high", F.expr(f"{name} div {side}")).withColumn("_low", F.col(name) % side)
    for i in range(ROUNDS):
        changed, other = ("_high", "_low") if i % 2 else ("_low", "_high")
        noise = F.pmod(F.xxhash64(F.lit(seed), F.lit(i), other), F.lit(side))
        df = df.withColumn(changed, (F.col(changed) + noise) % side)
    moved = F.when(only, F.col("_high") * side + F.col("_low")).otherwise(F.col(name))
    return df.withColumn(name, moved).drop("_high", "_low")


def shuffled_positions(df: DataFrame, column: str, count: int, seed: int) -> DataFrame:
    """Add ``position``: a permutation of the numbers 0 to ``count - 1`` in ``column``.

    The rounds permute the next square number of places.  A number that
    lands at or beyond ``count`` is permuted again until it doesn't ("cycle
    walking").  Only the few places beyond ``count``, at most twice its
    root, can make a walk longer, so they tell how many steps suffice.
    """
    side = isqrt(max(count - 1, 0)) + 1
    beyond, steps = df.sparkSession.range(count, side * side).withColumn("position", F.col("id")), 0
    while not beyond.isEmpty():
        # a walk that comes back to its start never leaves, and no number below ``count`` leads to it
        walking = (F.col("position") >= count) & (F.col("position") != F.col("id"))
        beyond = saved(_permute(beyond, "position", side, seed, F.lit(True)).where(walking), "walks")
        steps += 1
    df = _permute(df.withColumn("position", F.col(column)), "position", side, seed, F.lit(True))
    for _ in range(steps):
        df = _permute(df, "position", side, seed, F.col("position") >= count)
    return df


def shuffle_into_shards(rows: DataFrame, key: str, shards: int, seed: int = 11) -> DataFrame:
    """Shuffle rows into ``shards`` whose row counts differ by one at most; add ``shard`` and ``slot``.

    A row's place in the shuffle follows from its row number, the row count
    and ``seed``: ``shard`` is the place modulo the number of shards, and
    ``slot`` its quotient, so slots have no gaps.  Reruns agree.  Only the
    columns of ``rows`` are sorted and moved; pass narrow rows and join the
    texts later.  An empty table gives an empty result.
    """
    count = rows.count()
    # the row's own columns stay together, whatever their names
    held = rows.select(F.col(key).alias("key"), F.struct("*").alias("row"))
    placed = shuffled_positions(row_numbers(held, "key", count), "row_number", count, seed)
    shard, slot = (F.col("position") % shards).cast("int"), F.expr(f"position div {shards}")
    return placed.select("row.*", shard.alias("shard"), slot.alias("slot"))


def document_digests(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes plus one) and ``text_crc32`` of each text; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    )
