"""Near-duplicate vectors, found through an index of each vector's nearest pivots."""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmirror.llm.common import group_starts, saved, whole_groups
from cellmirror.llm.links import connected_components, spanning_stars

CELL = ["label", "size", "pivot", "home_part", "query_part"]
MAX_PIVOTS = 1024


def comparable(vectors: DataFrame) -> DataFrame:
    """Rows whose label is not null and whose vector is not null, not zero and has finite components only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where("label is not null").where(finite & F.exists("embedding", lambda x: x != 0))


def unit_rows(embeddings: pa.Array, size: int) -> np.ndarray:
    """Vectors of ``size`` components as rows of length 1, in double precision."""
    rows = embeddings.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    # dividing by the largest component first keeps the squares within range
    rows = rows / np.abs(rows).max(1, keepdims=True, initial=0)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, count: int, closest: float = 0.7) -> np.ndarray:
    """Up to ``count`` reference points among ``2 * count`` vectors picked by a hash of vec_id, no two of them alike."""
    picked = vectors.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(2 * count).collect()
    size = max((len(r["embedding"]) for r in picked), default=1)
    pivots = np.zeros((0, size))
    for row in picked:
        if len(row["embedding"]) == size and len(pivots) < count:
            unit = unit_rows(pa.array([row["embedding"]]), size)
            if (pivots @ unit[0]).max(initial=-1) < closest:
                pivots = np.concatenate([pivots, unit])
    return pivots


def nearest_pivots(units: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    """The numbers of the ``depth`` nearest pivots of each vector, nearest first.

    Vectors of another length than the pivots see them cut or filled with zeros.
    """
    width = min(units.shape[1], pivots.shape[1])
    near = units[:, :width] @ pivots[:, :width].T
    return np.argsort(-near, axis=1, kind="stable")[:, :depth]


def _link_cell(table: pa.Table, size: int, threshold: float, min_shared: int) -> pa.RecordBatch:
    """Compare the queries of one cell with the vectors at home in it; one row for each vector with a link."""
    home = table["is_home"].to_numpy(zero_copy_only=False)
    ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
    units, near = unit_rows(table["embedding"].combine_chunks(), size), table["near"].combine_chunks()
    near = near.flatten().to_numpy().reshape(table.num_rows, -1)
    bits = np.zeros((table.num_rows, int(near.max()) // 64 + 1), np.uint64)
    for column in near.T:
        bits[np.arange(len(bits)), column // 64] |= np.uint64(1) << (column % 64).astype(np.uint64)
    homes, queries = np.flatnonzero(home), np.flatnonzero(~home)
    found = []
    for i in range(0, len(queries), 256):
        part = queries[i : i + 256]
        shared = sum(np.bitwise_count(bits[part, k, None] & bits[None, homes, k]) for k in range(bits.shape[1]))
        q, h = np.nonzero(shared >= min(min_shared, near.shape[1]))
        q, h = part[q], homes[h]
        for j in range(0, len(q), 1 << 16):
            a, b = q[j : j + (1 << 16)], h[j : j + (1 << 16)]
            close = (np.einsum("ij,ij->i", units[a], units[b]) >= threshold) & (ids[a] != ids[b])
            found.append((a[close], b[close]))
    q, h = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 2
    nodes, place = np.unique(ids, return_inverse=True)
    links = np.bincount(place[q], copies[h], len(nodes))
    # the home vector's own search misses a query whose nearest pivot isn't near it, so that link counts for both here
    missed = (near[h] != near[q, :1]).all(1)
    links = (links + np.bincount(place[h[missed]], copies[q[missed]], len(nodes))).astype(np.int64)
    member, root = spanning_stars(len(nodes), place[q], place[h])
    top = np.arange(len(nodes))
    top[member] = root
    linked = (links > 0) | (top != np.arange(len(nodes)))
    return pa.record_batch([pa.array(nodes[linked]), pa.array(nodes[top[linked]]), pa.array(links[linked])], ["a", "b", "n_links"])


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, depth: int = 6, min_shared: int = 2, part_rows: int = 4096
) -> DataFrame:
    """Link vectors of the same label whose cosine is ``threshold`` or more.

    Returns ``vec_id, n_links`` (other vectors linked directly),
    ``component_id`` (the smallest vec_id reachable) and ``kept`` (it is its
    component's smallest) for every row.  Vectors that can't be compared
    (see :func:`comparable`) link with nothing.

    The index puts each vector into the list of its nearest pivot.  A vector
    looks through the lists of its ``depth`` nearest pivots, compares with
    those that share ``min_shared`` of their own, and verifies the cosine, so
    no pair is below ``threshold``.  A link that either search finds counts for
    both vectors; it is missed if the nearest pivot of neither is among the
    ``depth`` nearest of the other.  Equal
    vectors are one entry with a count.  Lists of over ``part_rows`` entries
    are cut into blocks that are compared block by block.
    """
    label = vectors.schema["label"].dataType.simpleString()
    keyed = vectors.select("vec_id", "label", "embedding", F.xxhash64("embedding").alias("k1"), F.hash("embedding", "label").alias("k2"))
    same = ["label", "k1", "k2"]
    entries = comparable(keyed).groupBy(*same).agg(
        F.min("vec_id").alias("entry"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")
    )
    entries = saved(entries, "vector_entries")
    count = entries.count()
    pivots = choose_pivots(entries.withColumnRenamed("entry", "vec_id"), min(MAX_PIVOTS, isqrt(count) + 1))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                near = nearest_pivots(unit_rows(part["embedding"], size), pivots, depth)
                yield pa.record_batch([*part.columns, pa.array(list(near.astype(np.int32)))], [*part.schema.names, "near"])

    rows = entries.select(F.col("entry").alias("vec_id"), "copies", "label", F.size("embedding").alias("size"), "embedding")
    element = vectors.schema["embedding"].dataType.simpleString()
    described = rows.mapInArrow(describe, f"vec_id long, copies long, label {label}, size int, embedding {element}, near array<int>")
    described = saved(described, "described_vectors")

    # one row at home, and one query for each near pivot
    roles = F.concat(
        F.array(F.struct(F.get("near", 0).alias("pivot"), F.lit(True).alias("is_home"))),
        F.transform("near", lambda p: F.struct(p.alias("pivot"), F.lit(False).alias("is_home"))),
    )
    placed = described.select("vec_id", "copies", "label", "size", "embedding", "near", F.inline(roles))
    lists = placed.groupBy("label", "size", "pivot").agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts"))
    placed = placed.join(lists, ["label", "size", "pivot"])
    own, every = F.pmod(F.hash("vec_id"), F.col("parts")), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    placed = placed.select("*", own.alias("own"), every.alias("other"))
    placed = placed.withColumn("home_part", F.when(F.col("is_home"), F.col("own")).otherwise(F.col("other")))
    placed = placed.withColumn("query_part", F.when(F.col("is_home"), F.col("other")).otherwise(F.col("own")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, CELL):
            starts = group_starts(table, CELL).tolist()
            for i, j in zip(starts, starts[1:]):
                if j - i > 1:
                    cell = table.slice(i, j - i)
                    yield _link_cell(cell, cell["size"][0].as_py(), threshold, min_shared)

    columns = [*CELL, "vec_id", "copies", "is_home", "embedding", "near"]
    cells = placed.select(*columns).repartition(*CELL).sortWithinPartitions(*CELL)
    links = saved(cells.mapInArrow(link, "a long, b long, n_links long"), "vector_links")

    groups = connected_components(links, "a", "b")
    counts = links.groupBy(F.col("a").alias("entry")).agg(F.sum("n_links").alias("n_links"))
    found = entries.select(*same, "entry", "copies").join(counts, "entry", "left")
    found = found.join(groups, found["entry"] == groups["node"], "left")
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    found = saved(found.select(*same, n_links.alias("n_links"), F.coalesce("component", "entry").alias("component_id")), "vector_groups")
    result = keyed.drop("embedding").join(found, same, "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.cast("long").alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
