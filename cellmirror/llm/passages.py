"""Removal of repeated passages: a count-min sketch finds the windows worth an exact count.

The sketch doesn't hold the windows themselves but their anchors.  A window's
anchor is the run of about half as many words in it that has the least hash.
Equal windows have equal anchors at the same place, so a window that occurs
twice has an anchor that does.  Neighbours mostly share their anchor, which
leaves about a tenth as many entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmirror.llm.common import saved, split_words, whole_groups

BASE = 0x9E3779B97F4A7C15
BLOCK_BITS = 20
REPEATED = 0xFFFFFFFF


@dataclass
class Sketch:
    """A merged count-min sketch: one bit for each row and cell says if two or more anchors fell into it."""

    filled: np.ndarray
    bits: int

    def __getstate__(self) -> tuple:
        return self.filled.shape, self.bits, pa.compress(self.filled.tobytes(), "zstd", asbytes=True)

    def __setstate__(self, state: tuple) -> None:
        shape, self.bits, packed = state
        self.filled = np.frombuffer(pa.decompress(packed, shape[0] * shape[1], "zstd"), np.uint8).reshape(shape)

    def repeated(self, anchors: np.ndarray) -> np.ndarray:
        """Which anchors the sketch takes for repeated: all that are, and a few others."""
        found = np.ones(len(anchors), bool)
        for row, filled in enumerate(self.filled):
            cells = _cells(anchors[found], row, self.bits)
            found[found] = (filled[cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype(np.uint8)) & 1 == 1
        return found


def _slices(batch: pa.RecordBatch, rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """Parts of a batch, so that the arrays made from its words stay small."""
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def _planes(values: np.ndarray) -> bytes:
    """32-bit numbers as all low halves, then all high ones, which are mostly 0 and compress to nothing."""
    return np.ascontiguousarray(values.astype("<u4").view("<u2").reshape(-1, 2).T).tobytes()


def _from_planes(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, "<u2").reshape(2, -1).T).view("<u4").ravel()


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base % 2**64, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


class Windows:
    """All runs of ``width`` words inside one text, for a number of texts.

    ``spots`` has the position of each run's first word among the words of
    all texts, ``starts`` that of each text's first word.  Hashes are sums of
    random word values times powers of an odd base, so that those of all
    runs of any length come from running sums.
    """

    def __init__(self, texts: pa.Array, width: int):
        codes, self.starts, dictionary = split_words(texts)
        digests = b"".join(xxhash.xxh3_128_digest(w) for w in dictionary.cast(pa.large_binary()).to_pylist())
        values = np.frombuffer(digests, "<u8").reshape(-1, 2)
        self.width, self.n_words = width, len(codes)
        self.inside = np.ones(max(self.n_words - width + 1, 0), bool)
        for end in self.starts[1:-1].tolist():
            self.inside[max(0, end - width + 1) : end] = False
        self.spots = np.flatnonzero(self.inside)
        up, self.down = _powers(BASE, self.n_words), _powers(pow(BASE, -1, 2**64), self.n_words)
        self.sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[codes, i] * up, dtype=np.uint64)]) for i in (0, 1)]

    def hashes(self, spots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two 64-bit hashes of the runs that start at ``spots``."""
        a, b = ((sums[spots + self.width] - sums[spots]) * self.down[spots] for sums in self.sums)
        return a, b

    def _least(self) -> tuple[np.ndarray, np.ndarray, int]:
        """The hashes of all shorter runs, the least of them from each position on, and how many these are."""
        short = (self.width + 1) // 2
        n, reach = max(self.n_words - short + 1, 0), self.width - short + 1
        runs = (self.sums[0][short:] - self.sums[0][:n]) * self.down[:n] if n else np.zeros(0, np.uint64)
        return runs, _spread(runs, reach, np.minimum), reach

    def anchors(self) -> np.ndarray:
        """The hash of each run's anchor, in the order of ``spots``."""
        return self._least()[1][self.spots]

    def distinct_anchors(self) -> np.ndarray:
        """The hashes of all anchors, once for each place that has one."""
        runs, least, reach = self._least()
        if not len(least):
            return least
        edge = np.zeros(reach - 1, np.uint64)
        # a shorter run is an anchor if some run around it has no lesser one
        return runs[_spread(np.concatenate([edge, np.where(self.inside, least, 0), edge]), reach, np.maximum) == runs]


def _spread(values: np.ndarray, reach: int, best: np.ufunc) -> np.ndarray:
    """The ``best`` of every ``reach`` values in a row."""
    done = 1
    while done < reach and len(values):
        step = min(done, reach - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def _cells(anchors: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The cell of each anchor in one row of the sketch."""
    mixed = anchors * np.uint64(pow(BASE, 2 * row + 1, 2**64))
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - bits)


def _pack(cells: np.ndarray) -> bytes:
    """Sorted cells as gaps of one byte each; 255 says that the gap goes on in the next byte."""
    gaps = np.diff(cells.astype(np.int64), prepend=0)
    packed = np.full(int((gaps // 255 + 1).sum()), 255, np.uint8)
    packed[np.cumsum(gaps // 255 + 1) - 1] = gaps % 255
    return packed.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    gaps = np.frombuffer(packed, np.uint8)
    return np.cumsum(gaps, dtype=np.int64)[gaps < 255]


def sketch_windows(documents: DataFrame, width: int, bits: int, rows: int) -> Sketch:
    """Count the anchors of all windows in a sketch of ``rows * 2**bits`` cells, merged from those of all partitions.

    Counts above two make no difference here, so they stay at two.  Each
    task sends the cells it has used, block by block.
    """
    block_bits = min(BLOCK_BITS, bits)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            used_cells: list[list[np.ndarray]] = [[] for _ in range(rows)]
            for part in _slices(batch):
                anchors = Windows(part["text"], width).distinct_anchors()
                for row in range(rows):
                    used_cells[row].append(_cells(anchors, row, bits).astype(np.uint32))
            for row in range(rows):
                cells = np.sort(np.concatenate(used_cells[row]))
                cells = cells[np.concatenate([np.ones(2, bool), cells[2:] != cells[:-2]])[: len(cells)]]
                blocks = (cells >> np.uint32(block_bits)).astype(np.int64)
                used = np.unique(blocks)
                edges = np.append(np.searchsorted(blocks, used), len(cells))
                low = cells & np.uint32((1 << block_bits) - 1)
                packed = [_pack(low[i:j]) for i, j in zip(edges, edges[1:])]
                part = (row << (bits - block_bits)) + used
                yield pa.record_batch([pa.array(part), pa.array(packed, pa.binary())], ["block", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, counts = None, np.zeros(1 << block_bits, np.uint8)

        def flush() -> pa.RecordBatch:
            return pa.record_batch([pa.array([block]), pa.array([np.packbits(counts > 1).tobytes()])], ["block", "cells"])

        for batch in batches:
            for key, packed in zip(batch["block"].to_pylist(), batch["cells"], strict=True):
                if key != block:
                    if block is not None:
                        yield flush()
                    block, counts[:] = key, 0
                cells = _unpack(packed.as_py())
                again = np.concatenate([[False], cells[1:] == cells[:-1]])
                for part in (cells[~again], cells[again]):
                    counts[part] = np.minimum(counts[part] + 1, 2)
        if block is not None:
            yield flush()

    parts = documents.select("text").mapInArrow(sketch, "block long, cells binary")
    merged = parts.repartition("block").sortWithinPartitions("block").mapInArrow(merge, "block long, cells binary")
    filled = np.zeros((rows << (bits - block_bits), max(1, (1 << block_bits) // 8)), np.uint8)
    for row in merged.toLocalIterator():
        filled[row["block"]] = np.frombuffer(row["cells"], np.uint8)
    return Sketch(filled.reshape(rows, -1), bits)


def unique_windows(documents: DataFrame, width: int, sketch: Broadcast, buckets: int) -> DataFrame:
    """Count exactly the windows that the sketch takes for repeated; return those that are not: ``row, spot``.

    Entries travel in packed columns: both parts of the hash, the document's
    number among the ``rows`` of its pack, and the window's place in it.
    """
    names = ["bucket", "a", "b", "rows", "text", "spot"]
    schema = "bucket long, a binary, b binary, rows binary, text binary, spot binary"

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, first = [], 0
            for part in _slices(batch):
                windows = Windows(part["text"], width)
                spots = windows.spots[sketch.value.repeated(windows.anchors())]
                a, b = windows.hashes(spots)
                text = np.searchsorted(windows.starts, spots, "right") - 1
                parts.append((a, b >> np.uint64(32), text + first, spots - windows.starts[text]))
                first += part.num_rows
            a, b, text, spot = (np.concatenate(x) for x in zip(*parts, strict=True))
            # of a window seen twice here, one entry goes on, marked as repeated
            order = np.argsort(a, kind="stable")
            same = (a[order][1:] == a[order][:-1]) & (b[order][1:] == b[order][:-1])
            spot[order[1:][same]] = REPEATED
            spot[order[:-1][same]] = REPEATED
            kept = np.ones(len(a), bool)
            kept[order[1:][same]] = False
            a, b, text, spot = a[kept], b[kept], text[kept], spot[kept]
            bucket = ((a >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            used, edges = np.unique(bucket[order], return_index=True)
            rows, packs = batch["row"].to_numpy(), []
            for i, j in zip(edges, [*edges[1:], len(order)]):
                pick = order[i:j]
                texts, number = np.unique(text[pick], return_inverse=True)
                packs.append((a[pick].tobytes(), b[pick].astype("<u4").tobytes(), rows[texts].tobytes(), _planes(number), _planes(spot[pick])))
            columns = [pa.array([p[i] for p in packs], pa.binary()) for i in range(5)]
            yield pa.record_batch([pa.array(used), *columns], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket"]):
            packs = table.select(names[1:]).to_pylist()
            a = np.concatenate([np.frombuffer(p["a"], "<u8") for p in packs])
            b = np.concatenate([np.frombuffer(p["b"], "<u4") for p in packs])
            row = np.concatenate([np.frombuffer(p["rows"], "<i8")[_from_planes(p["text"])] for p in packs])
            spot = np.concatenate([_from_planes(p["spot"]) for p in packs])
            order = np.lexsort((b, a))
            a, b = a[order], b[order]
            same = np.concatenate([[False], (a[1:] == a[:-1]) & (b[1:] == b[:-1]), [False]])
            single = order[~(same[1:] | same[:-1])]
            single = single[spot[single] != REPEATED]
            yield pa.record_batch([pa.array(row[single]), pa.array(spot[single].astype(np.int32))], ["row", "spot"])

    parts = documents.select("row", "text").mapInArrow(candidates, schema)
    return parts.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(count, "row long, spot int")


def remove_repeated_passages(
    documents: DataFrame, width: int = 35, rows: int = 2, max_sketch_bits: int = 30, bucket_words: int = 1 << 22
) -> DataFrame:
    """Remove each word covered by a window of ``width`` words that also starts anywhere else.

    Words end at ASCII white space and are compared unchanged.  Returns
    ``doc_id, text`` (the words kept, joined by one space), ``n_words`` and
    ``n_removed`` for every row.  Null, empty and short texts lose nothing.

    A sketch of ``rows`` rows overestimates how often each window's anchor
    occurs.  Only windows whose anchor it takes for repeated are counted
    exactly, by a 96-bit hash; none is lost.  The sketch grows with the text up to
    ``2**max_sketch_bits`` bits, as every task loads it.  Beyond that, more
    windows are counted exactly and the result stays the same.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    words = int((documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / 6) + 1
    # neighbouring windows share anchors: there are about four for every ``width`` words
    bits = min((12 * words // width).bit_length(), max_sketch_bits - (rows - 1).bit_length())
    bits = max(bits, 3)
    sketch = spark.sparkContext.broadcast(sketch_windows(documents, width, bits, rows))
    single = unique_windows(documents, width, sketch, max(1, words // bucket_words))
    # at most one entry for each word of a document
    single = single.groupBy("row").agg(F.collect_list("spot").alias("single"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _slices(whole)):
            windows = Windows(batch["text"], width)
            starts = windows.starts
            repeated = np.zeros(int(starts[-1]) + 1, np.int64)
            repeated[windows.spots[sketch.value.repeated(windows.anchors())]] = 1
            lists = batch["single"]
            single = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            counts = np.array([len(x) if x.is_valid else 0 for x in lists], np.int64)
            repeated[np.repeat(starts[:-1], counts) + single] = 0
            # a word is covered if one of the last ``width`` windows is repeated
            sums = np.concatenate([[0], np.cumsum(repeated)])
            ends = np.arange(len(repeated)) + 1
            keep = sums[ends] == sums[np.maximum(ends - width, 0)]
            kept, removed = [], []
            for i, (x, y) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)):
                words = (batch["text"][i].as_py() or "").encode().split()
                kept.append(b" ".join(compress(words, keep[x:y].tolist())).decode())
                removed.append(y - x - int(keep[x:y].sum()))
            columns = [batch["doc_id"], pa.array(kept, pa.string()), pa.array(np.diff(starts)), pa.array(removed, pa.int64())]
            yield pa.record_batch(columns, ["doc_id", "text", "n_words", "n_removed"])

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, text string, n_words long, n_removed long"
    return documents.join(single, "row", "left").select("doc_id", "text", "single").mapInArrow(clean, schema)
