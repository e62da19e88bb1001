"""Near-duplicate documents by SimHash fingerprints, compared in a self-join of a binary trie."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmirror.llm.common import group_starts, saved, whole_groups
from cellmirror.llm.links import connected_components, spanning_stars

SEED = 42
NODE_PAIR = ["turn", "left", "right"]
STEP = 6


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a text: each bit is 1 if over half the hashes of its word shingles have it set.

    A-Z is lower-cased and words end at ASCII white space.  A text with
    fewer words than a shingle counts as one shingle; one without words has
    the fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
    # 100,000 hashes at a time keep the unpacked bits of a very long text small
    parts = (hashes[i : i + 100_000] for i in range(0, len(hashes), 100_000))
    counts = sum(np.unpackbits(p.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64) for p in parts)
    return int(np.packbits(counts * 2 > len(hashes)).view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and the fingerprint of each whole text, as a signed 64-bit number; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint((t.as_py() or "").encode(), shingle) for t in batch["text"]], np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def close_pairs(values: np.ndarray, left: np.ndarray, right: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Traverse pairs of trie nodes from the top bit down and return the index pairs within ``distance`` bits.

    A node is a range ``[lo, hi)`` of ``values``, which are distinct and
    sorted within it.  ``left`` and ``right`` hold the ranges of the node
    pairs to start from.  Each level splits both nodes of a pair at one bit;
    a child pair that takes different branches has one more differing bit,
    and is dropped once it has more than ``distance``.
    """
    a0, a1, b0, b1 = *left, *right
    used = np.zeros(len(a0), np.int64)
    for bit in range(63, -1, -1):
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        other = a0 != b0  # a node paired with itself has its mixed child pair once
        a0, a1, b0, b1, used = (
            np.concatenate(x)
            for x in (
                (a0, am, a0, am[other]),
                (am, a1, am, a1[other]),
                (b0, bm, bm, b0[other]),
                (bm, b1, b1, bm[other]),
                (used, used, used + 1, used[other] + 1),
            )
        )
        live = (a1 > a0) & (b1 > b0) & (used <= distance) & ~((a0 == b0) & (a1 - a0 == 1))
        a0, a1, b0, b1, used = a0[live], a1[live], b0[live], b1[live], used[live]
    return a0, b0


def _descend(pairs: DataFrame, distance: int) -> DataFrame:
    """Split node pairs into their descendants up to ``STEP`` bits further down, within the error budget."""
    flips = [0, *(1 << i for i in range(STEP)), *((1 << i) | (1 << j) for i, j in combinations(range(STEP), 2))]
    if distance > 2:
        flips = list(range(1 << STEP))
    bits, depth = F.least(F.lit(STEP), 64 - F.col("depth")), F.col("depth")
    flip, used = F.col("flip"), F.bit_count(F.col("left").bitwiseXOR(F.col("right")))
    pairs = pairs.select("*", bits.alias("bits"), F.explode(F.array(*(F.lit(x).cast("long") for x in flips))).alias("flip"))
    pairs = pairs.where((flip < F.expr("shiftleft(1L, bits)")) & (used + F.bit_count(flip) <= distance))
    pairs = pairs.withColumn("own", F.expr("shiftrightunsigned(value, 64 - depth)"))
    pairs = pairs.withColumn("child", F.expr("shiftrightunsigned(value, 64 - depth - bits)"))
    pairs = pairs.withColumn("across", F.expr("if(own = left, right, left)"))
    pairs = pairs.withColumn(
        "partner", F.expr("shiftleft(across, bits) | ((child & (shiftleft(1L, bits) - 1)) ^ flip)")
    )
    first = F.when(F.col("left") == F.col("right"), F.col("child") <= F.col("partner")).otherwise(
        F.col("own") == F.col("left")
    )
    return pairs.select(
        "turn",
        (depth + F.col("bits")).alias("depth"),
        F.when(first, F.col("child")).otherwise(F.col("partner")).alias("left"),
        F.when(first, F.col("partner")).otherwise(F.col("child")).alias("right"),
        "value",
        "doc_id",
    )


def close_links(nodes: DataFrame, distance: int = 2, max_rows: int = 4096) -> DataFrame:
    """Links that connect fingerprints at ``distance`` or fewer differing bits.

    ``nodes`` has distinct ``fingerprint`` values with a ``doc_id`` each.
    The result holds ``a, b`` pairs of doc_ids that span the same connected
    components as all close pairs, not every pair.

    Two fingerprints within ``distance`` bits agree on at least one of
    ``distance + 1`` blocks of bits.  So the trie is built once for each
    block, with that block's bits on top, and the traversal starts from the
    nodes below the block.  A node pair with over ``max_rows`` fingerprints is first
    replaced by its descendants, so that no task gets an unbounded one.
    """
    edges = [round(64 * i / (distance + 1)) for i in range(distance + 2)]
    turns = F.array(*(F.struct(F.lit(a).alias("turn"), F.lit(b - a).alias("depth")) for a, b in zip(edges, edges[1:])))
    pairs = nodes.select("fingerprint", "doc_id", F.inline(turns))
    turned = "if(turn = 0, fingerprint, shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn))"
    pairs = pairs.withColumn("value", F.expr(turned)).withColumn("left", F.expr("shiftrightunsigned(value, 64 - depth)"))
    pairs = pairs.select("turn", "depth", "left", F.col("left").alias("right"), "value", "doc_id")
    ready = []
    while True:
        large = saved(pairs.groupBy(*NODE_PAIR, "depth").count().where(F.col("count") > max_rows).drop("count"), "nodes")
        if large.isEmpty():
            ready.append(pairs)
            break
        ready.append(pairs.join(large, [*NODE_PAIR, "depth"], "left_anti").select(pairs.columns))
        pairs = saved(_descend(pairs.join(large, [*NODE_PAIR, "depth"], "left_semi"), distance), "pairs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["depth", *NODE_PAIR]):
            values = table["value"].to_numpy().view(np.uint64)
            starts = group_starts(table, ["depth", *NODE_PAIR])
            first, last = starts[:-1], starts[1:]
            shift = (64 - table["depth"].to_numpy()).astype(np.uint64)
            in_left = (values >> shift) == table["left"].to_numpy().view(np.uint64)
            in_right = (values >> shift) == table["right"].to_numpy().view(np.uint64)
            # rows are sorted by value, so each node's rows lie together
            n_left, n_right = (np.add.reduceat(x.astype(np.int64), first) for x in (in_left, in_right))
            left_first = in_left[first]
            a0 = np.where(left_first, first, last - n_left)
            b0 = np.where(in_right[first], first, last - n_right)
            i, j = close_pairs(values, np.array([a0, a0 + n_left]), np.array([b0, b0 + n_right]), distance)
            member, root = spanning_stars(len(values), i, j)
            docs = table["doc_id"].to_numpy()
            yield pa.record_batch([pa.array(docs[member]), pa.array(docs[root])], ["a", "b"])

    parts = [p.repartition(*NODE_PAIR).sortWithinPartitions("depth", *NODE_PAIR, "value") for p in ready]
    links = parts[0].mapInArrow(run, "a long, b long")
    for part in parts[1:]:
        links = links.union(part.mapInArrow(run, "a long, b long"))
    return links


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``distance`` or fewer differing bits.

    Returns ``doc_id, fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest doc_id of the group, for every row of
    ``documents``.  Rows with equal fingerprints are one node of the search,
    so groups of copies never form pairs.  Null and empty texts share the
    fingerprint 0.  An empty table gives an empty result.
    """
    prints = saved(fingerprints(documents, shingle), "fingerprints")
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "fingerprint_nodes")
    groups = connected_components(close_links(nodes, distance), "a", "b")
    nodes = nodes.join(groups, nodes["doc_id"] == groups["node"], "left")
    nodes = saved(nodes.select("fingerprint", F.coalesce("component", "doc_id").alias("component_id")), "fingerprint_groups")
    text = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return prints.join(nodes, "fingerprint").select("doc_id", text, "component_id")
