"""Token-id files compressed with a Re-Pair grammar per block, readable at any document."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellmirror.llm.common import text_slices
from cellmirror.session import work_dir

END_ID = 0
KNOWN_WORDS = 1_000_000
# bytes of texts encoded at a time; the arrays made from their words take many times the space of the texts
TEXT_BYTES = 4_000_000
BLOCK_SCHEMA = (
    "shard int, start_in_shard long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "first_rule long, rules binary, rule_lengths binary, symbols binary"
)
# ids of words that a worker has met, by tokenizer file; tasks of one worker share them
_KNOWN: dict[str, WordIds] = {}
# white space next to a space, or a space at either end: such texts can't be cut at their single spaces
UNEVEN_SPACES = r"[\s\v\x{85}\pZ] | [\s\v\x{85}\pZ]|^ | $"


def _ragged_take(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the slices ``flat[s : s + n]``."""
    ends = np.cumsum(lengths)
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> Tokenizer:
    """A tokenizer that treats the names of special tokens in a text as ordinary text; each worker loads it once."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


class WordIds:
    """The ids of words with a space before them; remembers those of the first ``KNOWN_WORDS`` words."""

    def __init__(self) -> None:
        self.words, self.ids = pa.array([], pa.large_string()), np.zeros(0, "<u4")
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def find(self, tokenizer: Tokenizer, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids with the place and number of those of each of the distinct ``words``."""
        # looking the remembered words up among these hashes fewer words than the other way round
        spots = pc.fill_null(pc.index_in(self.words, value_set=words), -1).to_numpy()
        known = np.flatnonzero(spots >= 0)
        unknown = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
        unknown[spots[known]] = False
        new = words.filter(pa.array(unknown))
        new_ids, new_lengths = encode_words(tokenizer, new, word_openers(tokenizer))

        order = np.concatenate([spots[known], np.flatnonzero(unknown)])
        sizes = np.concatenate([self.lengths[known], new_lengths])
        starts, lengths = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        starts[order], lengths[order] = np.cumsum(sizes) - sizes, sizes
        ids = np.concatenate([_ragged_take(self.ids, self.starts[known], self.lengths[known]), new_ids])

        kept = min(len(new), KNOWN_WORDS - len(self.words))
        if kept > 0:
            self.words = pa.concat_arrays([self.words, new.slice(0, kept)])
            self.ids = np.concatenate([self.ids, new_ids[: new_lengths[:kept].sum()]])
            self.lengths = np.concatenate([self.lengths, new_lengths[:kept]])
            self.starts = np.cumsum(self.lengths) - self.lengths
        return ids, starts, lengths


def encode_words(tokenizer: Tokenizer, words: pa.Array, opens_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in a row, each with a space before it, and how many each has.

    Words don't begin or end with white space, so they are encoded as one
    text and cut where an id stands for a token that opens with a space.
    """
    lists = pa.ListArray.from_arrays(pa.array(np.append(np.arange(0, len(words), 1000), len(words)), pa.int32()), words)
    texts = [f" {text}" for text in pc.binary_join(lists, pa.scalar(" ", words.type)).to_pylist()]
    parts = [np.zeros(0, "<u4")]
    for i in range(0, len(texts), 50):
        parts += [np.array(x.ids, "<u4") for x in tokenizer.encode_batch_fast(texts[i : i + 50], add_special_tokens=False)]
    ids = np.concatenate(parts)
    return ids, np.diff(np.append(np.flatnonzero(opens_word[ids]), len(ids)))


@lru_cache(maxsize=1)
def word_openers(tokenizer: Tokenizer) -> np.ndarray:
    """Whether the token of each id opens with a space, which the vocabulary of a byte-level BPE writes as U+0120."""
    opens = np.zeros(tokenizer.get_vocab_size(), bool)
    opens[[i for token, i in tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True
    return opens


def encode_texts(tokenizer: Tokenizer, texts: pa.Array, known: WordIds | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and how many each has, the end id after each text included.

    A byte-level BPE never joins a word to what stands before its space, so
    each distinct word is encoded once.  Texts with white space next to a
    space are encoded whole.  A null text counts as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    whole = pc.match_substring_regex(texts, UNEVEN_SPACES)
    parts = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    words = parts.flatten().dictionary_encode()
    first = parts.offsets.to_numpy()[:-1] - parts.offsets.to_numpy()[0]
    opening = pc.if_else(whole, texts, words.dictionary.take(words.indices.take(pa.array(first)))).to_pylist()

    # piece 0 is the end id, then come the words, then each text's opening
    ids, starts, lengths = (known or WordIds()).find(tokenizer, words.dictionary)
    openings = [np.array(x.ids, "<u4") for x in tokenizer.encode_batch_fast(opening, add_special_tokens=False)]
    sizes = np.fromiter(map(len, openings), np.int64, len(openings))
    flat = np.concatenate([np.array([END_ID], "<u4"), ids, *openings])
    starts = np.concatenate([[0], starts + 1, 1 + len(ids) + np.cumsum(sizes) - sizes])
    lengths = np.concatenate([[1], lengths, sizes])
    order = words.indices.to_numpy().astype(np.int64) + 1
    order[first] = 1 + len(words.dictionary) + np.arange(len(texts))
    order = np.insert(order, np.append(first[1:], len(order)), 0)
    return _ragged_take(flat, starts[order], lengths[order]), np.diff(np.cumsum(lengths[order])[order == 0], prepend=0)


def build_grammar(ids: np.ndarray, min_count: int = 16, min_gain: float = 0.02) -> tuple[int, np.ndarray, np.ndarray]:
    """Replace frequent pairs of ids by nonterminals, again and again.

    Returns the first nonterminal, the pair that each nonterminal stands
    for, and the remaining symbols.  Every round counts all adjacent pairs
    and makes each symbol either a left or a right one, by where it is more
    frequent.  All pairs of a left and a right symbol seen ``min_count``
    times or more are then replaced at once, as no two of them overlap.
    Rounds end when one shortens the sequence by less than ``min_gain``.
    """
    first = int(ids.max(initial=0)) + 1
    symbols, rules, top = ids.astype(np.uint64), [], first
    while len(symbols) > 1:
        keys = (symbols[:-1] << np.uint64(32)) | symbols[1:]
        ordered = np.sort(keys)
        edges = np.append(np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])), len(ordered))
        counts, pairs = np.diff(edges), ordered[edges[:-1]]
        pairs, counts = pairs[counts >= min_count], counts[counts >= min_count]
        left, right = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        is_left = np.bincount(left, counts, top) >= np.bincount(right, counts, top)
        pairs = pairs[is_left[left] & ~is_left[right]]
        sides = is_left[symbols.astype(np.int64)]
        spots = np.flatnonzero(sides[:-1] & ~sides[1:])
        rule = np.searchsorted(pairs, keys[spots])
        hit = np.append(pairs, 0)[rule] == keys[spots] if len(pairs) else np.zeros(len(spots), bool)
        spots, rule = spots[hit], rule[hit]
        if len(spots) < max(1, min_gain * len(symbols)):
            break
        symbols[spots] = (top + rule).astype(np.uint64)
        symbols = np.delete(symbols, spots + 1)
        rules.append(pairs)
        top += len(pairs)
    pairs = np.concatenate(rules) if rules else np.zeros(0, np.uint64)
    return first, np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], 1).astype("<u4"), symbols.astype("<u4")


def expansion_lengths(first: int, rules: np.ndarray) -> np.ndarray:
    """How many ids each nonterminal stands for."""
    lengths = np.zeros(len(rules), np.int64)
    for i, (a, b) in enumerate(rules.tolist()):
        lengths[i] = (1 if a < first else lengths[a - first]) + (1 if b < first else lengths[b - first])
    return lengths


def expand(first: int, rules: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The ids that a run of symbols stands for."""
    while True:
        spots = np.flatnonzero(symbols >= first)
        if not len(spots):
            return symbols
        pair = rules[symbols[spots] - first]
        symbols = np.repeat(symbols, np.where(symbols >= first, 2, 1))
        spots += np.arange(len(spots))
        symbols[spots], symbols[spots + 1] = pair[:, 0], pair[:, 1]


def read_ids(block: dict, start: int, count: int) -> np.ndarray:
    """``count`` ids of a block from position ``start``, expanding only the symbols that hold them."""
    first, symbols = block["first_rule"], np.frombuffer(block["symbols"], "<u4")
    rules, rule_lengths = np.frombuffer(block["rules"], "<u4").reshape(-1, 2), np.frombuffer(block["rule_lengths"], "<i8")
    lengths = np.ones(len(symbols), np.int64)
    lengths[symbols >= first] = rule_lengths[symbols[symbols >= first] - first]
    ends = np.cumsum(lengths)
    i, j = np.searchsorted(ends, start, "right"), np.searchsorted(ends, start + count, "left") + 1
    begin = ends[i] - lengths[i] if i < len(ends) else start
    return expand(first, rules, symbols[i:j])[start - begin : start - begin + count]


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, block_tokens: int = 1 << 20) -> None:
    """Encode whole texts and write their ids in ascending doc_id order.

    Every row of the written Parquet table is a block: whole documents of
    about ``block_tokens`` ids (one document may be longer), their doc_ids
    and token counts, and the ids as a grammar.  Shards hold consecutive
    ranges of doc_ids; ``start_in_shard`` is the number of ids before a
    block.  Rows with equal doc_ids are written one after the other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known, shard, start = load_tokenizer(tokenizer_file), _KNOWN.setdefault(tokenizer_file, WordIds()), TaskContext.get().partitionId(), 0
        for batch in (part for whole in batches for part in text_slices(whole, TEXT_BYTES)):
            ids, counts = encode_texts(tokenizer, batch["text"], known)
            ends = np.cumsum(counts)
            cuts = np.unique(np.append(np.searchsorted(ends, np.arange(block_tokens, ends[-1:].sum(), block_tokens)) + 1, len(ends)))
            for i, j in zip([0, *cuts[:-1].tolist()], cuts.tolist(), strict=True):
                if i == j:
                    continue
                part = ids[ends[i] - counts[i] : ends[j - 1]]
                first, rules, symbols = build_grammar(part)
                block = {
                    "shard": shard, "start_in_shard": start, "n_tokens": len(part), "doc_ids": batch["doc_id"][i:j].to_pylist(),
                    "doc_tokens": counts[i:j].tolist(), "first_rule": first, "rules": rules.tobytes(),
                    "rule_lengths": expansion_lengths(first, rules).astype("<i8").tobytes(), "symbols": symbols.tobytes(),
                }
                start += len(part)
                yield pa.RecordBatch.from_pylist([block], SCHEMA)

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, BLOCK_SCHEMA).write.parquet(path)


SCHEMA = pa.schema(
    [("shard", pa.int32()), ("start_in_shard", pa.int64()), ("n_tokens", pa.int64())]
    + [("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("first_rule", pa.int64())]
    + [(name, pa.binary()) for name in ("rules", "rule_lengths", "symbols")]
)


def read_token_files(blocks: DataFrame) -> DataFrame:
    """Decode every document of a table of blocks.

    Returns ``doc_id, start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32``, the unsigned crc32 of its ids as little-endian 32-bit
    integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (row for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
                ids, counts = read_ids(block, 0, block["n_tokens"]), np.array(block["doc_tokens"], np.int64)
                ends = np.cumsum(counts)
                data = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True)]
                columns = [block["doc_ids"], [block["shard"]] * len(sums), block["start_in_shard"] + ends - counts, counts, sums]
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    names = ["doc_id", "shard", "offset", "n_tokens", "ids_crc32"]
    documents = blocks.mapInArrow(run, "doc_id long, shard int, offset long, n_tokens long, ids_crc32 long")
    # one row for each shard, as many as the write had tasks
    before = "coalesce(sum(sum(n_tokens)) over (order by shard rows between unbounded preceding and 1 preceding), 0)"
    shards = blocks.groupBy("shard").agg(F.expr(before).alias("shard_start"))
    start = (F.col("shard_start") + F.col("offset")).alias("start")
    return documents.join(F.broadcast(shards), "shard").select("doc_id", start, "n_tokens", "ids_crc32")


def token_ids(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write documents as token-id files in the shared folder and read them back, one row per document.

    Null and empty texts hold the end id alone.  An empty table gives an
    empty result.
    """
    spark, path = documents.sparkSession, work_dir(documents.sparkSession, "token_ids")
    write_token_files(documents, path, tokenizer_file)
    return read_token_files(spark.read.schema(BLOCK_SCHEMA).parquet(path))
