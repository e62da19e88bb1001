"""Mixing of sources to target weights, by a low-discrepancy schedule of slots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmirror.llm.common import WORD, saved

WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
# an odd number near 2**31 / golden ratio: its multiples modulo 2**31 spread evenly at every count
GOLDEN, MODULUS = 1_327_217_885, 1 << 31
CELLS = 4096
CHUNK = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Words to take from each source: ``source_no, source, source_size, target``,
    and ``below``, the targets of all sources before it.

    Sources in code point order, null last, have ``weights`` in turn and
    share the size of the whole input.  A target stops at ``max_passes``
    times its source's size; the others share the excess by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    # fill the sources that reach their limit first; the first one that doesn't has the level of all the rest
    sources = sources.withColumn("most", max_passes * F.col("source_size"))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    sources = sources.withColumn("level", left / F.sum("weight").over(after)).withColumn("place", F.row_number().over(order))
    open_ = F.when(F.col("most") > F.col("level") * F.col("weight"), F.struct("place", "level"))
    level = F.min(open_).over(everything)
    target = F.when(F.col("place") >= level["place"], level["level"] * F.col("weight")).otherwise(F.col("most"))
    sources = sources.withColumn("target", target.cast("double"))
    below = F.coalesce(F.sum("target").over(by_name.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return sources.select(F.row_number().over(by_name).alias("source_no"), "source", "source_size", "target", below.alias("below"))


def _running(df: DataFrame, group: str, part: str, order: list, value, name: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the same group, without one task for a large group.

    ``part`` cuts each group into ranges of the order.  Rows are summed
    within their range, on top of the sum of all earlier ranges.
    """
    ranges = df.groupBy(group, part).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(group, part, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0))).join(ranges, [group, part])
    return df.withColumn(name, F.col("_before") + F.col("_inside")).drop("_before", "_inside")


def source_schedule(sources: DataFrame, total: int, slots: int) -> DataFrame:
    """The source of each slot of the mix, and the slot's rank among those of its source: ``slot, source_no, rank``.

    Slot ``k`` is at the point ``frac(k * golden ratio)`` of the sources'
    targets laid end to end, so every stretch of the mix is near the target
    weights.  Points meet sources through the cells of a grid.
    """
    slot, grid = F.col("id"), CELLS / max(total, 1)
    point = (slot % MODULUS * GOLDEN % MODULUS) * F.lit(total / MODULUS)
    points = sources.sparkSession.range(slots).select(slot.alias("slot"), point.alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * grid))
    spans = sources.where("target > 0").select("source_no", "below", (F.col("below") + F.col("target")).alias("top"))
    spans = spans.withColumn("cell", F.explode(F.sequence(F.floor(F.col("below") * grid), F.floor(F.col("top") * grid))))
    found = points.join(spans, "cell").where("point >= below and point < top")
    found = found.select("source_no", "slot", F.floor(F.col("slot") / CHUNK).alias("chunk"))
    return _running(found, "source_no", "chunk", ["slot"], F.lit(1), "rank").select("slot", "source_no", "rank")


def sized_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, source, size``: the number of words of each text, 0 for a null one."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return documents.select("doc_id", "source", size.alias("size"))


def mix_sources(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES, seed: int = 7
) -> tuple[DataFrame, DataFrame]:
    """Mix the documents of all sources to target weights.

    ``sizes`` comes from :func:`sized_documents`.  Returns the documents
    with ``source_size`` and ``target`` of their source, and the mix: one
    row for each part of a document in a slot, with ``slot, start`` (first
    word within the document) and ``words``.  Both have ``source_no`` and
    ``at``, the document's place in its source, to join them by.

    Each source is a shuffled stream of words, read up to ``max_passes``
    times and cut into equal blocks.  The n-th slot of a source takes its
    n-th block.  There are at least 2**17 slots, and at least four for each
    document.  The shuffle depends on doc_id and ``seed`` alone.  Documents
    without words take no part in the mix.  An empty table gives an empty mix.
    """
    total, count = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    block = max(1, total // max(1 << 17, 4 * count))
    sources = saved(source_targets(sizes, weights, max_passes), "sources")
    schedule = saved(source_schedule(sources, total, -(-total // block)), "schedule")

    shuffled = sizes.withColumn("key", F.xxhash64(F.lit(seed), "doc_id"))
    parts = max(0, (count // 50_000).bit_length())
    shuffled = shuffled.withColumn("part", F.shiftrightunsigned("key", 64 - parts) if parts else F.lit(0))
    named = sources.drop("below")
    shuffled = shuffled.join(named, shuffled["source"].eqNullSafe(named["source"])).drop(named["source"])
    placed = saved(_running(shuffled, "source_no", "part", ["key", "doc_id", "size"], F.col("size"), "at"), "placed")

    taken = schedule.groupBy("source_no").agg((F.count("*") * block).alias("taken"))
    one_pass = placed.where("size > 0").join(taken, "source_no")
    passes = F.least(F.lit(max_passes), F.ceil(F.col("taken") / F.col("source_size")))
    parts = one_pass.withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), passes - 1)))
    parts = parts.withColumn("begin", F.col("at") + F.col("pass") * F.col("source_size"))
    parts = parts.withColumn("end", F.col("begin") + F.col("size"))
    parts = parts.withColumn("rank", F.explode(F.sequence(F.expr(f"begin div {block}"), F.expr(f"(end - 1) div {block}"))))
    begin = F.greatest("begin", F.col("rank") * block)
    words = F.least(F.col("end"), (F.col("rank") + 1) * block) - begin
    parts = parts.select("source_no", "rank", "at", "doc_id", (begin - F.col("begin")).alias("start"), words.alias("words"))
    mix = parts.join(schedule, ["source_no", "rank"]).select("slot", "source_no", "at", "doc_id", "start", "words")
    return placed.select("source_no", "at", "doc_id", "size", "source_size", "target"), mix


def words_taken(sizes: DataFrame) -> DataFrame:
    """How many words the mix takes from each document, repeats counted: ``doc_id, size, source_size, target, taken``."""
    placed, mix = mix_sources(sizes)
    taken = mix.groupBy("source_no", "at").agg(F.sum("words").alias("words"))
    # documents without words share their place with the next one
    taken = placed.join(taken, ["source_no", "at"], "left")
    words = F.when(F.col("size") > 0, F.coalesce("words", F.lit(0))).otherwise(F.lit(0)).cast("long")
    return taken.select("doc_id", "size", "source_size", "target", words.alias("taken"))
