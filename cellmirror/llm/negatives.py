"""Hard negatives for contrastive training, found by exact inner-product search.

The vectors are kept in buckets of similar length, each with a sorted list of
every coordinate.  A score that a candidate must reach gives, with the
bucket's greatest length, the widest angle it may have to the anchor.  That
angle bounds its coordinates, so only rows within these bounds on the anchor's
largest coordinates are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmirror.llm.common import saved

BUCKET = "group int, bucket int, size int, ids array<long>, labels array<long>, vectors binary"
GROUP_BUCKETS = 64


class Bucket:
    """Vectors of similar length with a sorted list of each coordinate of their directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels = ids, labels
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
        self.longest = float(lengths.max())
        # doubles are exact as long as no score exceeds 2**53
        self.vectors = vectors.astype(float) if self.longest < 2**26 else vectors
        self.units = vectors / np.maximum(lengths, 1)[:, None]
        self.order = np.argsort(self.units, axis=0)
        self.lists = np.take_along_axis(self.units, self.order, axis=0).T.copy()

    def candidates(self, anchor: np.ndarray, least: float, focus: int = 4) -> np.ndarray | slice:
        """Rows whose score with the anchor may be ``least`` or more."""
        length = np.sqrt((anchor.astype(float) ** 2).sum())
        if least <= 0:
            return slice(None)
        if least > length * self.longest * (1 + 1e-9):
            return np.zeros(0, np.int64)
        unit = anchor / length
        chosen = np.argsort(-np.abs(unit))[:focus]
        # the margin covers rounding, which the exact scores make up for
        spread, angle = np.arccos(min(1, least / (length * self.longest))) + 1e-6, np.arccos(np.clip(unit[chosen], -1, 1))
        low, high = np.cos(np.minimum(np.pi, angle + spread)) - 1e-9, np.cos(np.maximum(0, angle - spread)) + 1e-9
        ranges = [np.searchsorted(self.lists[f], (a, b)) for f, a, b in zip(chosen, low, high, strict=True)]
        narrowest = int(np.argmin([j - i for i, j in ranges]))
        i, j = ranges[narrowest]
        if 2 * (j - i) > len(self.ids):
            return slice(None)
        rows = self.order[i:j, chosen[narrowest]]
        near = self.units[rows[:, None], chosen]
        return rows[((near >= low) & (near <= high)).all(1)]

    def scores(self, anchor: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        """Exact inner products."""
        exact = self.vectors.dtype == float and (anchor.astype(float) ** 2).sum() < 2.0**52
        vectors = self.vectors[rows] if exact else self.vectors[rows].astype(np.int64)
        return (vectors @ anchor.astype(vectors.dtype)).astype(np.int64)


def best(ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` highest scores, equal ones by smaller id."""
    if len(scores) > 4 * count:
        high = scores >= np.partition(scores, len(scores) - count)[len(scores) - count]
        ids, scores = ids[high], scores[high]
    order = np.lexsort((ids, -scores))[:count]
    return ids[order], scores[order]


def _collect(found: tuple | None, ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    return best(*((ids, scores) if found is None else (np.append(found[0], ids), np.append(found[1], scores))), count)


def search_positives(buckets: list[Bucket], query: dict, anchor: np.ndarray, count: int) -> list[tuple]:
    """The best-scored other rows with the anchor's label: ``anchor_id, positive_id, score``."""
    found, least = None, -np.inf
    for bucket in buckets:
        rows = bucket.candidates(anchor, least)
        scores, ids = bucket.scores(anchor, rows), bucket.ids[rows]
        good = (bucket.labels[rows] == query["labels"][0]) & (ids != query["ids"][0]) & (scores >= least)
        found = _collect(found, ids[good], scores[good], count)
        least = found[1][-1] if len(found[1]) == count else -np.inf
    return [(query["ids"][0], i, s, None, None) for i, s in zip(*(x.tolist() for x in found), strict=True)] if found else []


def search_negatives(buckets: list[Bucket], query: dict, anchor: np.ndarray, count: int, band: tuple[int, int]) -> list[tuple]:
    """For each positive, the best-scored rows of other labels whose score is within ``band`` percent of the positive's."""
    bounds = [(-(-band[0] * p["score"] // 100), band[1] * p["score"] // 100) for p in query["positives"]]
    wanted = [i for i, (low, high) in enumerate(bounds) if low <= high]
    least, found = {i: bounds[i][0] for i in wanted}, {}
    for bucket in buckets if wanted else []:
        rows = bucket.candidates(anchor, min(least.values()))
        scores, ids = bucket.scores(anchor, rows), bucket.ids[rows]
        other = bucket.labels[rows] != query["labels"][0]
        for i in wanted:
            good = other & (scores >= least[i]) & (scores <= bounds[i][1])
            if good.any():
                found[i] = _collect(found.get(i), ids[good], scores[good], count)
                if len(found[i][1]) == count:
                    least[i] = int(found[i][1][-1])
    positives = [(query["ids"][0], p["id"], p["score"]) for p in query["positives"]]
    return [(*positives[i], n, s) for i, (ids, scores) in found.items() for n, s in zip(ids.tolist(), scores.tolist(), strict=True)]


def scaled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, size, vector, length``: components times ``scale``, rounded down; rows that can't take part are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where("label IS NOT NULL AND size(embedding) > 0").where(finite)
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = rows.select(F.col("vec_id").cast("long"), F.xxhash64("label").alias("label"), F.size("embedding").alias("size"), scaled.alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    return rows.withColumn("length", length).where(f"vec_id IS NOT NULL AND length < {2.0**31}")


def build_buckets(rows: DataFrame, groups: int, bucket_rows: int) -> DataFrame:
    """Pack vectors of similar length into buckets of ``bucket_rows``; the buckets of one partition are a group."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = batch["size"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(sizes)]
            for i in (k for a, b in zip(edges, edges[1:]) for k in range(a, b, bucket_rows)):
                part = batch.slice(i, min(bucket_rows, next(e for e in edges if e > i) - i))
                data = part["vector"].flatten().to_numpy(zero_copy_only=False).astype("<i8").tobytes()
                row = [[group], [number], [int(sizes[i])], [part["vec_id"].to_numpy()], [part["label"].to_numpy()], [pa.compress(data, "zstd", asbytes=True)]]
                types = [pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
                number += 1
                yield pa.record_batch([pa.array(x, t) for x, t in zip(row, types, strict=True)], ["group", "bucket", "size", "ids", "labels", "vectors"])

    # vec_id spreads vectors of equal length
    ranged = rows.repartitionByRange(groups, "size", F.desc("length"), "vec_id").sortWithinPartitions("size", F.desc("length"))
    return ranged.select("vec_id", "label", "size", "vector").mapInArrow(pack, BUCKET)


def _vectors(row: dict) -> np.ndarray:
    data = pa.decompress(row["vectors"], 8 * row["size"] * len(row["ids"]), "zstd", asbytes=True)
    return np.frombuffer(data, "<i8").reshape(-1, row["size"])


def search_groups(buckets: DataFrame, anchors: DataFrame, groups: int, search: Callable) -> DataFrame:
    """Search every group of buckets for every anchor; ``anchors`` are ``ids, labels, size, vector, positives``."""
    positives = "array<struct<id: bigint, score: bigint>>"
    every = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")
    asked = anchors.select(every, "size", "ids", "labels", "vector", "positives")
    held = buckets.withColumn("positives", F.lit(None).cast(positives))
    rows = held.unionByName(asked, allowMissingColumns=True).repartition(groups, "group")
    # a group's buckets come before the anchors
    rows = rows.sortWithinPartitions("group", F.col("bucket").isNull(), "bucket")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, loaded = None, {}
        for batch in batches:
            found = []
            for row in (row for i in range(0, batch.num_rows, 64) for row in batch.slice(i, 64).to_pylist()):
                if row["group"] != group:
                    group, loaded = row["group"], {}
                if row["bucket"] is not None:
                    loaded.setdefault(row["size"], []).append(Bucket(np.array(row["ids"]), np.array(row["labels"]), _vectors(row)))
                else:
                    found += search(loaded.get(row["size"], []), row, np.array(row["vector"]))
            if found:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], names)

    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    return rows.mapInArrow(run, ", ".join(f"{n} long" for n in names))


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: str,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    scale: int = 256,
    bucket_rows: int = 4096,
) -> DataFrame:
    """For each anchor and positive, the closest rows of other labels that are clearly further away than the positive.

    ``vectors`` has ``vec_id, label, embedding``; ``anchors`` is an SQL condition
    on them.  Components are multiplied by ``scale`` and rounded down, so that
    scores, the inner products with the anchor, are whole numbers.  Higher
    scores come first, equal ones by smaller vec_id.  An anchor's positives are
    its first ``positives`` other rows of the same label.  Its negatives for a
    positive are the first ``negatives`` rows of other labels whose score is
    ``band[0]`` to ``band[1]`` percent of the positive's.

    Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id,
    positive_score, negative_score``.  Rows with a null vec_id or label, or a
    vector that is null, empty, has null or non-finite components or is too long
    for 64-bit scores (2**31 after scaling) take no part.  Only vectors with
    equally many components are compared.  Of anchors with the same vec_id, the
    one with the greatest vector counts.

    The search is exact.  Every anchor looks through every group of buckets,
    so anchors, not vectors, are copied; a group has up to
    ``GROUP_BUCKETS * bucket_rows`` vectors.
    """
    rows = scaled_vectors(vectors, scale)
    count = -(-rows.count() // bucket_rows)
    buckets = saved(build_buckets(rows, max(1, -(-count // GROUP_BUCKETS), min(count, GROUP_BUCKETS)), bucket_rows), "length_buckets")
    groups = (buckets.agg(F.max("group")).first()[0] or 0) + 1

    chosen = scaled_vectors(vectors.where(anchors), scale).groupBy("vec_id").agg(F.max(F.struct("vector", "label", "size")).alias("row"))
    asked = chosen.select("vec_id", F.array("vec_id").alias("ids"), F.array("row.label").alias("labels"), "row.size", "row.vector")
    none = F.lit(None).cast("array<struct<id: bigint, score: bigint>>").alias("positives")
    near = search_groups(buckets, asked.select("*", none), groups, lambda b, q, v: search_positives(b, q, v, positives))
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    lists = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
    )
    asked = saved(asked.join(lists, "vec_id"), "anchors")
    found = search_groups(buckets, asked, groups, lambda b, q, v: search_negatives(b, q, v, negatives, band))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
