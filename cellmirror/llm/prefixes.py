"""Prefix trie of conversations: which openings they share, and how much text sharing them saves."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmirror.llm.common import saved

PAD = np.iinfo(np.int64).min  # comes before every turn id
NO_ENDS = hashlib.sha256(b"").hexdigest()
PIECE = 2048
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]


@dataclass
class Threads:
    """Conversations as turn ids: those of conversation ``i`` are the ``lengths[i]`` from ``first[i]`` on.

    An id is a pair of 64-bit hashes, ``a`` and ``b``; ``size`` has the bytes of each turn's text.
    """

    conv: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    a: np.ndarray
    b: np.ndarray
    size: np.ndarray

    def outermost(self, pick: Callable) -> int:
        """The first (``np.min``) or last (``np.max``) conversation in the order of their turn ids."""
        rows, depth = np.arange(len(self.conv)), 0
        while len(rows) > 1:
            longer = self.lengths[rows] > depth
            if not longer.all() and (pick is np.min or not longer.any()):
                return int(rows[~longer][0])
            rows = rows[longer]
            for ids in (self.a, self.b):
                values = ids[self.first[rows] + depth]
                rows = rows[values == pick(values)]
            depth += 1
        return int(rows[0])

    def prefix_keys(self, row: int) -> list[bytes]:
        """A digest of each prefix of a conversation, from the empty one on."""
        state = hashlib.blake2b(digest_size=16)
        keys = [state.digest()]
        for i in range(self.first[row], self.first[row] + self.lengths[row]):
            state.update(self.a[i].tobytes() + self.b[i].tobytes())
            keys.append(state.digest())
        return keys


@dataclass
class Nodes:
    """Trie nodes by rising depth: the parent's number, members, smallest member, and bytes of the last turn's text."""

    depth: np.ndarray
    parent: np.ndarray
    n_convs: np.ndarray
    conv: np.ndarray
    size: np.ndarray


def build_trie(threads: Threads, band: int = 16) -> tuple[Nodes, np.ndarray]:
    """The trie of some conversations, and the node at which each of them ends.

    Turn ids are laid out as a matrix with one conversation a row, padded at
    the end, and its rows are sorted.  A node starts at every row that differs
    from the one above in its own column or in one before.  The matrix has
    ``band`` columns at most; conversations that go on come into the next one,
    sorted by the node they have reached, so that a few long ones don't widen
    it for all.
    """
    at, total, depth = np.zeros(len(threads.conv), np.int64), 1, 0
    levels = [Nodes(*(np.array([x]) for x in (0, -1, len(at), threads.conv.min(), 0)))]
    rows = np.flatnonzero(threads.lengths > 0)
    while len(rows):
        columns = np.arange(depth, min(depth + band, threads.lengths[rows].max()))
        inside = columns < threads.lengths[rows, None]
        spots = np.where(inside, threads.first[rows, None] + columns, 0)
        a, b = (np.where(inside, ids[spots], PAD) for ids in (threads.a, threads.b))
        order = np.lexsort([x[:, j] for j in reversed(range(len(columns))) for x in (b, a)] + [at[rows]])
        rows, a, b, inside, spots = rows[order], a[order], b[order], inside[order], spots[order]
        changed = np.ones(a.shape, bool)
        changed[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        changed[1:, 0] |= at[rows[1:]] != at[rows[:-1]]
        changed = np.logical_or.accumulate(changed, axis=1) & inside
        for j in range(len(columns)):
            starts, live = np.flatnonzero(changed[:, j]), inside[:, j]
            members = np.add.reduceat(live, starts, dtype=np.int64)
            least = np.minimum.reduceat(np.where(live, threads.conv[rows], np.iinfo(np.int64).max), starts)
            depths = np.full(len(starts), depth + j + 1)
            levels.append(Nodes(depths, at[rows[starts]], members, least, threads.size[spots[starts, j]]))
            at[rows[live]] = (total - 1 + np.cumsum(changed[:, j]))[live]
            total += len(starts)
        depth += len(columns)
        rows = rows[threads.lengths[rows] > depth]
    return Nodes(*(np.concatenate([getattr(x, f.name) for x in levels]) for f in fields(Nodes))), at


def _shard_rows(threads: Threads, shard: int) -> Iterator[pa.Table]:
    """The nodes of a range of sorted conversations.

    Only the openings of its first and last conversation can go on in another
    range.  Those nodes have a ``key`` that is the same in all ranges, and
    their counts leave out the nodes with a key and all below those; the
    others are complete.
    """
    nodes, at = build_trie(threads)
    keys: dict[int, bytes] = {}
    for row in (threads.outermost(np.min), threads.outermost(np.max)):
        node = int(at[row])
        for key in reversed(threads.prefix_keys(row)):
            keys[node] = key
            node = int(nodes.parent[node])
    inner = np.ones(len(nodes.depth), bool)
    inner[list(keys)] = False
    children = np.bincount(nodes.parent[1:][inner[1:]], minlength=len(inner))
    leaves = (inner & (children == 0)).astype(np.int64)
    saves = np.where(inner, (nodes.n_convs - 1) * nodes.size, 0)
    edges = np.flatnonzero(np.diff(nodes.depth, prepend=-1, append=-1))
    for i, j in reversed(list(zip(edges[1:-1].tolist(), edges[2:].tolist(), strict=True))):
        for sums in (leaves, saves):
            np.add.at(sums, nodes.parent[i:j], np.where(inner[i:j], sums[i:j], 0))

    ends, pieces = [NO_ENDS] * len(inner), []
    order = np.lexsort((threads.conv, at))
    last, begin = np.unique(at[order], return_index=True)
    for node, i, j in zip(last.tolist(), begin.tolist(), [*begin[1:].tolist(), len(order)], strict=True):
        members = threads.conv[order[i:j]].tolist()
        if inner[node]:
            ends[node] = hashlib.sha256(",".join(map(str, members)).encode()).hexdigest()
        else:
            pieces += [(shard, keys[node], k, ",".join(map(str, members[k : k + PIECE]))) for k in range(0, len(members), PIECE)]
    own = pa.array(_sparse(keys, len(inner)), pa.binary())
    above = _sparse({i: keys[p] for i, p in enumerate(nodes.parent.tolist()) if p in keys}, len(inner))
    parent_conv = pa.array(nodes.conv[nodes.parent], mask=nodes.parent < 0)
    columns = [pa.array(np.full(len(inner), shard, np.int32)), own, pa.array(above, pa.binary()), pa.array(nodes.size)]
    columns += [pa.array(x) for x in (nodes.conv, nodes.depth)] + [parent_conv]
    columns += [pa.array(x) for x in (nodes.n_convs, children, leaves, saves)]
    yield pa.table([*columns, pa.array(ends)], ["shard", "key", "parent_key", "size", *NODE, "ends_sha256"])
    if pieces:
        yield pa.table([pa.array(x) for x in zip(*pieces, strict=True)], ["shard", "key", "piece", "ends"])


def _sparse(values: dict[int, bytes], n: int) -> list[bytes | None]:
    out: list[bytes | None] = [None] * n
    for i, value in values.items():
        out[i] = value
    return out


SHARD_SCHEMA = pa.schema(
    [("shard", pa.int32()), ("key", pa.binary()), ("parent_key", pa.binary()), ("size", pa.int64())]
    + [(name, pa.int64()) for name in NODE]
    + [("ends_sha256", pa.string()), ("piece", pa.int64()), ("ends", pa.string())]
)
SHARD_DDL = f"shard int, key binary, parent_key binary, size long, {', '.join(f'{n} long' for n in NODE)}, ends_sha256 string, piece long, ends string"


def _join_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the nodes that ranges share: add each one's counts to its parent, the deepest first."""
    nodes = {row["key"]: row for batch in batches for row in batch.to_pylist()}
    for node in sorted(nodes.values(), key=lambda x: -x["depth"]):
        node["n_leaves"] += node["n_children"] == 0
        node["saved_bytes"] += (node["n_convs"] - 1) * node["size"]
        parent = nodes.get(node["parent_key"])
        node["parent_conv_id"] = parent and parent["conv_id"]
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_bytes"] += node["saved_bytes"]
    if nodes:
        yield pa.RecordBatch.from_pylist([{c: n[c] for c in ("key", *NODE)} for n in nodes.values()], pa.schema([("key", pa.binary()), *((c, pa.int64()) for c in NODE)]))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined pieces of each key, read in order and never held together."""
    key, state = None, hashlib.sha256()
    for batch in batches:
        for new, piece in zip(batch["key"].to_pylist(), batch["ends"].to_pylist(), strict=True):
            if new == key:
                state.update(b",")
            else:
                if key is not None:
                    yield pa.record_batch([pa.array([key]), pa.array([state.hexdigest()])], ["key", "ends_sha256"])
                key, state = new, hashlib.sha256()
            state.update(piece.encode())
    if key is not None:
        yield pa.record_batch([pa.array([key]), pa.array([state.hexdigest()])], ["key", "ends_sha256"])


def turn_ids(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation as ``conv_id, ids`` (two hashes a turn) and ``sizes`` (bytes of its texts), in the order of its turns."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("entry"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    # a list leaves out the missing turns of conversations that have none
    lists = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    ids = F.flatten(F.transform("entries", lambda t: F.array(t["a"], t["b"])))
    return lists.select("conv_id", ids.alias("ids"), F.col("entries.size").alias("sizes"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 1 << 20) -> DataFrame:
    """The trie of all conversations: one row for each distinct sequence of first turns.

    ``turns`` has ``conv_id, turn, role, text``; turns are ordered by ``turn``,
    null first, and equal ones by a hash of their content.  A null role or text
    counts as empty.  Rows with a null conv_id take no part.  ``conversations``
    may name further ``conv_id``, whose conversations have no turns.

    Returns ``conv_id`` (smallest member: conversations that start this way),
    ``depth`` (turns; the root has none), ``parent_conv_id``, ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes of the subtree),
    ``saved_bytes`` (text of the subtree that needs no second copy when shared
    openings are stored once) and ``ends_sha256`` (of the comma-joined ids of
    the members that end here, ascending).  Without conversations there are no
    rows.

    Tasks build the trie of one range of sorted conversations each, of about
    ``shard_turns`` turns, however many conversations are alike.  Only the
    openings of a range's first and last conversation are joined across
    ranges; a single task can do that, as there are two for each range.
    """
    threads = saved(turn_ids(turns, conversations), "turn_ids")
    size = threads.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if batch.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts).combine_chunks()
        ids, sizes = table["ids"].combine_chunks(), table["sizes"].combine_chunks()
        lengths = np.diff(sizes.offsets.to_numpy()).astype(np.int64)
        flat = ids.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)
        conv = table["conv_id"].to_numpy()
        threads = Threads(conv, lengths, np.cumsum(lengths) - lengths, flat[:, 0], flat[:, 1], sizes.flatten().to_numpy(zero_copy_only=False))
        for part in _shard_rows(threads, TaskContext.get().partitionId()):
            n = part.num_rows
            columns = [part[f.name].combine_chunks().cast(f.type) if f.name in part.column_names else pa.nulls(n, f.type) for f in SHARD_SCHEMA]
            yield from pa.Table.from_arrays(columns, schema=SHARD_SCHEMA).to_batches(max_chunksize=100_000)

    # conv_id spreads equal conversations over several ranges
    ranges = threads.repartitionByRange(size // shard_turns + 1, "ids", "conv_id")
    parts = saved(ranges.mapInArrow(run, SHARD_DDL), "trie_parts")
    shared = parts.where("key IS NOT NULL AND piece IS NULL")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    same = [F.first(c).alias(c) for c in ("parent_key", "size", "depth")]
    joined = shared.groupBy("key").agg(F.min("conv_id").alias("conv_id"), *same, *sums).repartition(1)
    joined = saved(joined.mapInArrow(_join_shared, f"key binary, {', '.join(f'{n} long' for n in NODE)}"), "shared_nodes")
    return _all_nodes(parts, shared, joined)


def _all_nodes(parts: DataFrame, shared: DataFrame, joined: DataFrame) -> DataFrame:
    """Complete nodes and joined ones together, each with its parent's smallest member and the hash of its ends."""
    inner, columns = parts.where("key IS NULL"), [*NODE, "ends_sha256"]
    # joined by range as well, as a shared node may have any number of children
    parents = shared.select("shard", "key").join(joined.select("key", F.col("conv_id").alias("above")), "key")
    parents = parents.withColumnRenamed("key", "parent_key")
    below = inner.where("parent_key IS NOT NULL").join(parents, ["shard", "parent_key"]).withColumn("parent_conv_id", F.col("above"))
    pieces = parts.where("piece IS NOT NULL").select("key", "ends", "shard", "piece")
    ends = pieces.repartition("key").sortWithinPartitions("key", "shard", "piece").select("key", "ends")
    top = joined.join(ends.mapInArrow(_hash_ends, "key binary, ends_sha256 string"), "key", "left").fillna(NO_ENDS, ["ends_sha256"])
    return inner.where("parent_key IS NULL").select(columns).union(below.select(columns)).union(top.select(columns))
