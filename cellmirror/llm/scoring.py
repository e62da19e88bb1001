"""Language-model scores of texts: n-grams counted over a whole corpus, applied as a backoff automaton.

The model is never held in one place.  Documents are encoded in blocks.
Every block asks for the n-grams it contains, tasks that each own a range of
n-gram hashes add up the counts of all blocks, and the totals go back to the
blocks that asked.  A block then builds the part of the automaton that its
texts can reach.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmirror.llm.common import group_starts, saved, split_words, text_slices, whole_groups

END = " "  # no word holds a space


@dataclass
class Grams:
    """The distinct n-grams of one length in a block.

    Gram ``i`` is ``history[i]``, a gram one word shorter, followed by
    ``word[i]``; ``suffix[i]`` is the gram without its first word.  ``at`` has
    the gram that ends at each position of the text, or -1.
    """

    history: np.ndarray
    word: np.ndarray
    suffix: np.ndarray
    keys: np.ndarray
    at: np.ndarray


def block_grams(codes: np.ndarray, word_keys: np.ndarray, order: int) -> list[Grams]:
    """The grams of 1 to ``order`` words in a block of texts.

    ``codes`` holds the words of all texts; the last code is the end of a
    text and also stands before the first.  No gram goes on after an end, but
    the end before a text counts as its first word.
    """
    end, none = len(word_keys) - 1, np.zeros(len(word_keys), np.int64)
    levels = [Grams(none, np.arange(len(word_keys)), none, word_keys, codes.astype(np.int64))]
    for length in range(2, order + 1):
        last = levels[-1]
        valid = last.at[:-1] >= 0
        if length > 2:
            valid &= codes[:-1] != end
        spots = np.flatnonzero(valid) + 1
        pairs, number = np.unique((last.at[spots - 1] << 32) | codes[spots], return_inverse=True)
        history, word = pairs >> 32, pairs & 0xFFFFFFFF
        suffix, at = np.zeros(len(pairs), np.int64), np.full(len(codes), -1)
        suffix[number], at[spots] = last.at[spots], number
        keys = (last.keys[history] * np.uint64(0x9E3779B97F4A7C15) + word_keys[word]) * np.uint64(0xD6E8FEB86659FD93)
        levels.append(Grams(history, word, suffix, (keys ^ (keys >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15), at))
    return levels


@dataclass
class Automaton:
    """States are word sequences seen in training; state 0 is the empty one.

    ``arcs`` are sorted numbers ``state << 32 | word`` with a larger one at the
    end, each with the log10 probability of the word in that state and the
    state it leads to.  A word
    without an arc takes the failure arc to ``shorter[state]``, at the cost of
    ``backoff[state]``.  In state 0 it costs ``unknown`` and stays there.
    """

    arcs: np.ndarray
    log_prob: np.ndarray
    target: np.ndarray
    shorter: np.ndarray
    backoff: np.ndarray
    unknown: float

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one word in each of many texts; return the new states and the log10 probabilities."""
        cost, out, open_ = np.zeros(len(state)), np.zeros(len(state), np.int64), np.arange(len(state))
        while len(open_):
            wanted = (state[open_] << 32) | word[open_]
            arc = np.searchsorted(self.arcs, wanted)
            hit = self.arcs[arc] == wanted
            found, arc = open_[hit], arc[hit]
            cost[found] += self.log_prob[arc]
            out[found] = self.target[arc]
            open_ = open_[~hit]
            lost = state[open_] == 0
            cost[open_[lost]] += self.unknown
            open_ = open_[~lost]
            cost[open_] += self.backoff[state[open_]]
            state = state.copy()
            state[open_] = self.shorter[state[open_]]
        return out, cost


def build_automaton(levels: list[Grams], counts: list[np.ndarray], tokens: int, types: int, strength: float) -> Automaton:
    """The automaton of a block's grams, given how often each was seen in training.

    Single words have add-one probabilities over ``types`` known words and one
    unknown.  Longer grams mix their relative frequency with the probability
    of the word after a shorter history, which weighs as much as ``strength``
    sightings of the history (Dirichlet smoothing), so the probabilities of
    all words in a state add up to 1.
    """
    end, states, number, prob = len(levels[0].word) - 1, 1, [], []
    arcs, target, log_prob, shorter, backoff = [], [], [], [np.zeros(1, np.int64)], [np.zeros(1)]
    for k, (grams, count) in enumerate(zip(levels, counts, strict=True)):
        seen = count > 0
        # states of the seen grams, in the order of their arcs
        number.append(np.where(seen, states + np.cumsum(seen) - 1, 0))
        if k == 0:
            prob.append((count + 1) / (tokens + types + 1))
            from_state, suffix_state = np.zeros(len(count), np.int64), np.zeros(len(count), np.int64)
        else:
            known = counts[k - 1][grams.history]
            prob.append((count + strength * prob[k - 1][grams.suffix]) / (known + strength))
            from_state, suffix_state = number[k - 1][grams.history], number[k - 1][grams.suffix]
        arcs.append(((from_state << 32) | grams.word)[seen])
        log_prob.append(np.log10(prob[k][seen]))
        longest = k == len(levels) - 1
        # after an end, the next text starts with nothing but that end before it
        target.append(np.where(grams.word == end, number[0][end] if len(levels) > 1 else 0, suffix_state if longest else number[k])[seen])
        if not longest:
            states += int(seen.sum())
            shorter.append(suffix_state[seen])
            backoff.append(np.log10(strength / (count[seen] + strength)))
    arcs.append(np.array([np.iinfo(np.int64).max]))
    parts = (np.concatenate(x) for x in (arcs, log_prob, target, shorter, backoff))
    return Automaton(*parts, -float(np.log10(tokens + types + 1)))


def traverse(model: Automaton, codes: np.ndarray, order: int, lane: int = 256) -> np.ndarray:
    """Log10 probability of every word of a block, read from left to right.

    The text is cut into lanes of ``lane`` words that are read side by side.
    As a state is made of the last ``order - 1`` words at most, a lane first
    reads that many words before it, which don't count.
    """
    scores, width = np.zeros(len(codes)), order - 1
    first = np.arange(0, len(codes), lane)
    state = np.zeros(len(first), np.int64)
    for i in range(-width, lane):
        spots = first + i
        live = np.flatnonzero((spots >= 0) & (spots < len(codes)))
        state[live], cost = model.step(state[live], codes[spots[live]])
        if i >= 0:
            scores[spots[live]] = cost
    return scores


def _pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers as four planes of bytes, which compress well where most numbers are small."""
    return pa.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * count, "zstd", asbytes=True), np.uint8).reshape(4, count)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def encode_blocks(documents: DataFrame, held_out: str, block_bytes: int) -> DataFrame:
    """Documents as word codes, one row for each block of about ``block_bytes`` of text; the ids of the blocks are random."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch, block_bytes)):
            words, starts, dictionary = split_words(pc.ascii_lower(part["text"]))
            keys = [xxhash.xxh64_intdigest(w) for w in [*dictionary.cast(pa.large_binary()).to_pylist(), END.encode()]]
            # an end before the first text and one after each
            codes = np.insert(words.astype(np.int64), starts, len(dictionary))
            lengths = np.diff(starts) + 1
            trained = int(lengths[~part["held_out"].to_numpy(zero_copy_only=False)].sum())
            row = [[uuid.uuid4().bytes], [part["doc_id"].to_pylist()], [part["held_out"].to_pylist()], [lengths], [_pack(codes)], [np.array(keys, "<u8").tobytes()], [trained], [len(codes)]]
            types = [pa.binary(), pa.list_(part["doc_id"].type), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(x, t) for x, t in zip(row, types, strict=True)], names)

    names = ["block", "doc_ids", "held_out", "lengths", "codes", "word_keys", "train_tokens", "size"]
    schema = f"block binary, doc_ids array<{kind}>, held_out array<boolean>, lengths array<long>, codes binary, word_keys binary, train_tokens long, size long"
    return documents.select("doc_id", "text", F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out")).mapInArrow(run, schema)


def _grams_of(row: dict, order: int) -> tuple[np.ndarray, list[Grams]]:
    codes = _unpack(row["codes"], row["size"])
    return codes, block_grams(codes, np.frombuffer(row["word_keys"], "<u8"), order)


def gram_totals(blocks: DataFrame, order: int, range_bits: int) -> DataFrame:
    """How often each gram of a block occurs in the training texts of all blocks.

    Returns rows of ``block, length, range, totals, types``: the totals of the
    block's grams of one length whose hashes begin with the ``range_bits`` bits
    ``range``, in the order of their hashes, and on one row of each range the
    number of its grams seen in training.
    """
    place = ["length", "range"]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            trained = np.append(False, np.repeat(~np.array(row["held_out"], bool), row["lengths"]))
            for length, grams in enumerate(_grams_of(row, order)[1], 1):
                counts = np.bincount(grams.at[trained & (grams.at >= 0)], minlength=len(grams.keys))
                by_key = np.argsort(grams.keys)
                keys, counts = grams.keys[by_key], counts[by_key]
                ranges = (keys >> np.uint64(64 - range_bits)).astype(np.int64) if range_bits else np.zeros(len(keys), np.int64)
                used, edges = np.unique(ranges, return_index=True)
                spans = list(zip(edges.tolist(), [*edges[1:].tolist(), len(keys)], strict=True))
                columns = [[row["block"]] * len(used), [length] * len(used), used, [keys[i:j].tobytes() for i, j in spans], [_pack(counts[i:j]) for i, j in spans]]
                kinds = [pa.binary(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["block", *place, "keys", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, place):
            starts = group_starts(table, place).tolist()
            for group in (table.slice(i, j - i) for i, j in zip(starts, starts[1:])):
                keys = [np.frombuffer(k.as_py(), "<u8") for k in group["keys"]]
                counts = np.concatenate([_unpack(c.as_py(), len(k)) for c, k in zip(group["counts"], keys, strict=True)])
                distinct, number = np.unique(np.concatenate(keys), return_inverse=True)
                totals = np.bincount(number, counts, len(distinct)).astype(np.int64)
                found = np.split(totals[number], np.cumsum([len(k) for k in keys])[:-1])
                types = np.zeros(len(keys), np.int64)
                types[0] = np.count_nonzero(totals)
                packed = pa.array([pa.compress(x.astype("<i8").tobytes(), "zstd", asbytes=True) for x in found], pa.binary())
                sizes = pa.array([len(x) for x in found])
                columns = [*(group[c].combine_chunks() for c in ("block", *place)), packed, sizes, pa.array(types)]
                yield pa.record_batch(columns, ["block", *place, "totals", "size", "types"])

    asked = blocks.mapInArrow(ask, "block binary, length int, range long, keys binary, counts binary")
    asked = asked.repartition(*place).sortWithinPartitions(*place)
    return asked.mapInArrow(add, "block binary, length int, range long, totals binary, size long, types long")


def score_texts(
    documents: DataFrame, held_out: str, order: int = 2, strength: float = 300.0, block_bytes: int = 1 << 22, range_grams: int = 1 << 21
) -> DataFrame:
    """Log10 probability of every whole text under a model of its words, learned from the rows without the condition ``held_out``.

    A-Z is lower-cased, words end at ASCII white space, and an end follows the
    last word and counts as one.  The model looks back at ``order - 1`` words
    (see :func:`build_automaton`).  Returns for each row ``doc_id, held_out,
    n_tokens, n_known`` (tokens seen in training), ``train_tokens`` (all tokens
    learned from), ``base_score`` (with add-one frequencies of single words)
    and ``score``.  A null text counts as empty; where ``held_out`` is null the
    row is learned from.  Without any row to learn from, all scores are 0.

    The counts cover the whole corpus and their tables grow with it: nothing
    is cut off, and no task holds more than a block or one range of hashes.
    N-grams are told apart by 64-bit hashes.
    """
    blocks = saved(encode_blocks(documents, held_out, block_bytes), "encoded_texts")
    tokens, size = blocks.agg(F.coalesce(F.sum("train_tokens"), F.lit(0)), F.coalesce(F.sum("size"), F.lit(0))).first()
    totals = saved(gram_totals(blocks, order, (size // range_grams).bit_length()), "gram_totals")
    types = totals.where("length = 1").agg(F.coalesce(F.sum("types"), F.lit(0))).first()[0]
    kind = documents.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids in ((batch.slice(i, 1).to_pylist()[0], batch["doc_ids"][i].values) for batch in batches for i in range(batch.num_rows)):
            codes, levels = _grams_of(row, order)
            counts = [np.zeros(len(g.keys), np.int64) for g in levels]
            for length, grams in enumerate(levels, 1):
                parts = [np.frombuffer(pa.decompress(t["totals"], 8 * t["size"], "zstd", asbytes=True), "<i8") for t in row["totals"] if t["length"] == length]
                counts[length - 1][np.argsort(grams.keys)] = np.concatenate(parts) if parts else 0
            model = build_automaton(levels, counts, tokens, types, strength)
            lengths = np.array(row["lengths"])
            first = np.cumsum(lengths) - lengths
            known = counts[0][codes[1:]]
            sums = [np.add.reduceat(x, first) for x in (known > 0, np.log10((known + 1) / (tokens + types + 1)), traverse(model, codes, order)[1:])]
            columns = [ids, pa.array(row["held_out"]), pa.array(lengths), pa.array(sums[0].astype(np.int64)), pa.array(np.full(len(ids), tokens)), *map(pa.array, sums[1:])]
            yield pa.record_batch(columns, names)

    answers = totals.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("length", "range", "totals", "size"))).alias("totals"))
    rows = blocks.join(answers, "block")
    return rows.mapInArrow(score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
