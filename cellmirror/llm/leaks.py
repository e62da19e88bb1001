"""Benchmark items that have leaked into documents, found with a BM25 index of the items."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmirror.llm.common import split_words

K1, B = 1.2, 0.75
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
NOT_WORD = re.compile(r"\W+")
# white space that str.split() knows beyond the ASCII kinds that split_words() does
WIDER_SPACE = r"[\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def normal_words(text: str) -> list[str]:
    """A text's words without case and punctuation."""
    return [w for w in (NOT_WORD.sub("", x.lower()) for x in text.split()) if w]


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """An item's words before its last sentence, and those of its last one; a single sentence is cut in half."""
    parts = [w for w in map(normal_words, SENTENCE_END.split(text)) if w]
    if len(parts) > 1:
        return sum(parts[:-1], []), parts[-1]
    words = parts[0] if parts else []
    return words[: (len(words) + 1) // 2], words[(len(words) + 1) // 2 :]


def overlap(part: list[str], passage: list[str], size: int = 3) -> float:
    """The share of a part's word sequences of length ``size`` (or its own length, if shorter) that a passage holds."""
    size = min(size, len(part))
    if not size:
        return 1.0
    held = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)}
    own = [tuple(part[i : i + size]) for i in range(len(part) - size + 1)]
    return sum(x in held for x in own) / len(own)


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges ``[start, start + length)``, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


@dataclass(frozen=True)
class ItemIndex:
    """An inverted index of items in blocks, with the greatest weight of each term in each block.

    Weights are BM25 scores as a share of what the item scores for its own
    text, so one threshold fits short and long items.  Items are in order of
    length, so a block's greatest weights are close to those of its items.
    """

    ids: list
    parts: list[tuple[list[str], list[str]]]
    terms: dict[str, int]
    # postings, by term and then item; and their blocks, by term and then block
    term_starts: np.ndarray
    block_starts: np.ndarray
    blocks: np.ndarray
    most: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    block_size: int
    longest: int

    @classmethod
    def build(cls, rows: list[tuple[object, str]], block_size: int = 16) -> ItemIndex:
        split = sorted(((i, question_and_answer(t or "")) for i, t in rows), key=lambda x: len(x[1][0]) + len(x[1][1]))
        split = [x for x in split if x[1][0]]
        counts = [Counter(q + a) for _, (q, a) in split]
        found = Counter(w for c in counts for w in c)
        sizes = [sum(c.values()) for c in counts]
        mean, terms, postings = sum(sizes) / max(len(sizes), 1), {w: i for i, w in enumerate(sorted(found))}, []
        for item, (count, size) in enumerate(zip(counts, sizes, strict=True)):
            norm = K1 * (1 - B + B * size / mean)
            score = {w: log(1 + (len(counts) - found[w] + 0.5) / (found[w] + 0.5)) * n * (K1 + 1) / (n + norm) for w, n in count.items()}
            postings += [(terms[w], item, s / sum(score.values())) for w, s in score.items()]
        postings.sort()
        table = np.array(postings, float).reshape(-1, 3)
        term, items, weights = table[:, 0].astype(np.int64), table[:, 1].astype(np.int64), table[:, 2]
        block = items // block_size
        new = np.concatenate([[True], (term[1:] != term[:-1]) | (block[1:] != block[:-1])])[: len(term)]
        starts = np.flatnonzero(new)
        most = np.maximum.reduceat(weights, starts) if len(starts) else weights
        term_starts = np.searchsorted(term[starts], np.arange(len(terms) + 1))
        ids, parts = [x[0] for x in split], [x[1] for x in split]
        return cls(ids, parts, terms, term_starts, np.append(starts, len(term)), block[starts], most, items, weights, block_size, max(sizes, default=1))

    def search(self, passage: np.ndarray, term: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All items that score ``threshold`` or more for a passage: passage numbers, item numbers and scores.

        ``passage`` and ``term`` list the distinct terms of the passages.  The greatest weights of a passage's terms in a block add
        up to a bound on its items; only blocks that can reach the threshold
        have their items scored.
        """
        n_blocks = int(self.blocks.max(initial=0)) + 1
        spans = self.term_starts[term + 1] - self.term_starts[term]
        at, owner = _spans(self.term_starts[term], spans), np.repeat(passage, spans)
        # only the cells of passages and blocks that share a term
        cells, cell = np.unique(owner * n_blocks + self.blocks[at], return_inverse=True)
        bound = np.bincount(cell, self.most[at], len(cells))
        # sums of shares carry rounding errors
        open_ = bound[cell] >= threshold - 1e-9
        at, owner = at[open_], owner[open_]
        spans = self.block_starts[at + 1] - self.block_starts[at]
        posting, owner = _spans(self.block_starts[at], spans), np.repeat(owner, spans)
        pairs, place = np.unique(owner * len(self.ids) + self.items[posting], return_inverse=True)
        scores = np.bincount(place, self.weights[posting], len(pairs))
        hit = scores >= threshold - 1e-9
        return pairs[hit] // len(self.ids), pairs[hit] % len(self.ids), scores[hit]


def _leaks_in_batch(index: ItemIndex, batch: pa.RecordBatch, threshold: float, min_overlap: float) -> list[tuple]:
    codes, starts, dictionary = split_words(pc.replace_substring_regex(batch["text"], WIDER_SPACE, " "))
    names = [NOT_WORD.sub("", w.lower()) for w in dictionary.to_pylist()]
    known = np.fromiter((index.terms.get(w, -1) for w in names), np.int64, len(names))
    # passages are twice as long as the longest item and start at every such length, so each item fits into one
    step = index.longest
    n_passages = np.maximum(-(-np.diff(starts) // step), 1)
    first = np.cumsum(n_passages) - n_passages
    text = np.repeat(np.arange(len(n_passages)), np.diff(starts))
    part = (np.arange(len(codes)) - starts[text]) // step
    term = known[codes]
    passage = np.concatenate([first[text] + part, (first[text] + part - 1)[part > 0]])
    term = np.concatenate([term, term[part > 0]])
    pairs = np.unique((passage * len(index.terms) + term)[term >= 0])
    found = index.search(pairs // len(index.terms), pairs % len(index.terms), threshold)
    rows = []
    for number, item, score in zip(*(x.tolist() for x in found), strict=True):
        row = int(np.searchsorted(first, number, "right")) - 1
        begin = (number - int(first[row])) * step
        # words without letters or digits take up places, so the passage may end a little later for the exact check
        words = [names[c] for c in codes[starts[row] + begin : min(starts[row] + begin + 3 * step, starts[row + 1])]]
        words = [w for w in words if w]
        shares = [overlap(p, words) for p in index.parts[item]]
        if min(shares) >= min_overlap:
            rows.append((batch["doc_id"][row].as_py(), index.ids[item], begin, score, *shares))
    return rows


def find_leaks(
    documents: DataFrame, items: DataFrame, threshold: float = 0.6, min_overlap: float = 0.5, part_items: int = 20_000
) -> DataFrame:
    """Find the documents that hold a benchmark item's question and answer.

    Every passage of every document queries a BM25 index of the items.
    Items that reach ``threshold`` of their own score are checked: at least
    ``min_overlap`` of the three-word sequences both of the question and of
    the answer must occur.  Returns one row for each document and item:
    ``doc_id, item_id, passage_start`` (in words), ``score,
    question_overlap, answer_overlap``.

    The index goes to every task.  Benchmarks of over ``part_items`` items
    are searched in several parts.  Null and empty texts and items match
    nothing; an empty benchmark finds no leaks.
    """
    spark = documents.sparkSession
    doc_id, item_id = documents.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, item_id {item_id}, passage_start long, score double, question_overlap double, answer_overlap double"
    parts = items.count() // part_items + 1
    found = spark.createDataFrame([], schema)
    part_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    for part in range(parts):
        rows = [tuple(r) for r in items.where(part_of == part).select("item_id", "text").collect()]
        index = spark.sparkContext.broadcast(ItemIndex.build(sorted(rows, key=repr)))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(0, batch.num_rows if index.value.ids else 0, 1000):
                    leaks = _leaks_in_batch(index.value, batch.slice(i, 1000), threshold, min_overlap)
                    if leaks:
                        columns = [pa.array(c) for c in zip(*leaks, strict=True)]
                        yield pa.record_batch(columns, schema_names)

        schema_names = ["doc_id", "item_id", "passage_start", "score", "question_overlap", "answer_overlap"]
        found = found.union(documents.select("doc_id", "text").mapInArrow(run, schema))
    best = F.max_by(F.struct("passage_start", "score", "question_overlap", "answer_overlap"), F.struct("score", -F.col("passage_start")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")
