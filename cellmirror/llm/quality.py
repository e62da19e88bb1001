"""A text quality classifier: ridge regression on random Fourier features of document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmirror.llm.common import saved, split_words

# classes of bytes whose shares are statistics; bytes of other letters count as lower case
CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r\x0b\x0c", b".,;:'\"-()?", b"!", b"|"]
STATISTICS = 16
FOLDS = 3


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` numbers for each text: its length, kinds of characters, and repetition of words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    codes, starts, dictionary = split_words(texts)
    n_bytes, n_words = pc.binary_length(texts).to_numpy().astype(float), np.diff(starts).astype(float)
    table = np.full(256, len(CLASSES), np.int64)
    table[128:] = 0
    for i, members in enumerate(CLASSES):
        table[list(members)] = i
    kinds = [np.bincount(table[np.frombuffer(t.as_buffer(), np.uint8)], minlength=len(CLASSES) + 1) for t in texts.cast(pa.large_binary())]
    shares = np.array(kinds, float).reshape(-1, len(CLASSES) + 1) / np.maximum(n_bytes, 1)[:, None]

    text = np.repeat(np.arange(len(n_words)), n_words.astype(np.int64))
    length = pc.utf8_length(dictionary).to_numpy().astype(float)[codes]
    per_text = lambda at, values=None: np.bincount(at, values, len(n_words)) / np.maximum(n_words, 1)
    mean = per_text(text, length)
    spread = np.sqrt(np.maximum(per_text(text, length**2) - mean**2, 0))
    inside = text[1:] == text[:-1]
    doubled = per_text(text[1:][inside & (codes[1:] == codes[:-1])])
    words = np.sort(text * len(dictionary) + codes)
    first = np.concatenate([[True], words[1:] != words[:-1]])[: len(words)]
    distinct = per_text(words[first] // max(len(dictionary), 1))
    counts = np.diff(np.append(np.flatnonzero(first), len(words)))
    most = np.zeros(len(n_words))
    np.maximum.at(most, words[first] // max(len(dictionary), 1), counts)
    pairs = (text[1:].astype(np.uint64) << np.uint64(44)) ^ (codes[1:].astype(np.uint64) * np.uint64(len(dictionary)) + codes[:-1].astype(np.uint64))
    pairs = np.sort(pairs[inside])
    new = np.concatenate([[True], pairs[1:] != pairs[:-1]])[: len(pairs)]
    fresh = np.bincount((pairs[new] >> np.uint64(44)).astype(np.int64), minlength=len(n_words))[: len(n_words)] / np.maximum(n_words, 1)
    rest = [np.log1p(n_words), np.log1p(mean), np.log1p(spread), doubled, distinct, most / np.maximum(n_words, 1), fresh]
    lines = pc.count_substring(texts, "\n").to_numpy() / np.maximum(n_words, 1)
    return np.column_stack([shares, *rest, lines])


@dataclass(frozen=True)
class QualityModel:
    """Scores text statistics; ``levels`` calibrates raw scores at ``knots`` to the share of good documents."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features of a Gaussian kernel over standardised statistics, and a constant."""
        scaled = np.clip((statistics - self.centre) / self.scale, -6, 6)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(waves))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.knots, self.levels)


def is_held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by a checksum of their id, takes no part in training."""
    return _remainder(doc_id) == 2


def _remainder(doc_id: Column) -> Column:
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 4


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def isotonic(scores: np.ndarray, positives: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit the rising step function nearest to the share of positives at rising scores: each step's mean score and level."""
    steps: list[list[float]] = []
    for score, positive, count in zip(scores.tolist(), positives.tolist(), counts.tolist(), strict=True):
        steps.append([score * count, positive, count])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last, strict=True)]
    table = np.array(steps)
    return table[:, 0] / table[:, 2], table[:, 1] / table[:, 2]


def fit_quality(labelled: DataFrame, n_features: int = 256, ridge: float = 1e-3, fit_partitions: int = 16) -> QualityModel:
    """Fit the model to rows of ``statistics, quality (0 or 1), fold (0 to 2)``.

    Each partition sums its part of the normal equations for every fold.
    The sums of two folds give the weights that score the third one, and
    these scores calibrate the model, whose own weights come from all three.
    Without rows, every score is 0.5.
    """
    item = [F.get("statistics", i) for i in range(STATISTICS)]
    first = labelled.agg(F.count("*"), *map(F.avg, item), *map(F.stddev_pop, item)).first()
    rng = np.random.default_rng(5)
    frequencies, phases = rng.normal(0, 1 / np.sqrt(STATISTICS / 2), (STATISTICS, n_features)), rng.uniform(0, 2 * np.pi, n_features)
    if not first[0]:
        zeros = np.zeros(STATISTICS)
        return QualityModel(zeros, zeros + 1, frequencies, phases, np.zeros(n_features + 1), np.zeros(1), np.full(1, 0.5))
    centre, scale = np.array(first[1 : STATISTICS + 1], float), np.array(first[STATISTICS + 1 :], float)
    start = QualityModel(centre, np.where(scale > 1e-9, scale, 1), frequencies, phases, np.zeros(n_features + 1), np.zeros(1), np.zeros(1))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, n_features + 1, n_features + 2))
        for batch in batches:
            x, y, fold = start.features(_matrix(batch["statistics"])), batch["quality"].to_numpy(), batch["fold"].to_numpy()
            for f in range(FOLDS):
                part = x[fold == f]
                total[f] += part.T @ np.column_stack([part, y[fold == f]])
        rows = total.reshape(-1, n_features + 2)
        yield pa.record_batch([pa.array(np.arange(len(rows))), pa.array(list(rows))], ["row", "values"])

    def add(table: pa.Table) -> pa.Table:
        values = table["values"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1).sum(0)
        return pa.table({"row": table["row"][:1], "values": pa.array([values])})

    few = labelled.coalesce(fit_partitions)
    summed = few.mapInArrow(sums, "row long, values array<double>").groupBy("row").applyInArrow(add, "row long, values array<double>")
    total = np.zeros((FOLDS * (n_features + 1), n_features + 2))
    for row in summed.collect():
        total[row["row"]] = row["values"]
    folds = total.reshape(FOLDS, n_features + 1, n_features + 2)

    def solve(equations: np.ndarray) -> np.ndarray:
        count = equations[-1, -2]
        return np.linalg.solve(equations[:, :-1] + (ridge * count / n_features + 1e-2) * np.eye(n_features + 1), equations[:, -1])

    others = np.array([solve(folds.sum(0) - folds[f]) for f in range(FOLDS)])

    def held_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = (start.features(_matrix(batch["statistics"])) * others[batch["fold"].to_numpy()]).sum(1)
            yield pa.record_batch([pa.array(np.rint(np.clip(scores, -1, 2) * 500).astype(np.int64)), batch["quality"]], ["bin", "quality"])

    # scores between -1 and 2 in steps of 1/500 make 1,501 rows at most
    bins = few.mapInArrow(held_back, "bin long, quality double").groupBy("bin").agg(F.sum("quality"), F.count("*")).collect()
    score, positives, counts = np.array(sorted(map(tuple, bins)), float).T
    knots, levels = isotonic(score / 500, positives, counts)
    return QualityModel(start.centre, start.scale, frequencies, phases, solve(folds.sum(0)), knots, levels)


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.7, max_fit_rows: int = 200_000) -> DataFrame:
    """Learn what ``labels.quality`` marks and score every whole text.

    Returns ``doc_id, held_out, score`` (0 to 1, the expected share of good
    documents among such texts) and ``predicted`` (1 from ``threshold`` on).
    Only the text is used for a score.  The model learns from labelled
    documents that are not held out, ``max_fit_rows`` of them at most,
    chosen by a hash of doc_id.  Null and empty texts are scored alike.
    Without labels every score is 0.5.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 2000):
                part = batch.slice(i, 2000)
                yield pa.record_batch([part["doc_id"], pa.array(list(text_statistics(part["text"])))], ["doc_id", "statistics"])

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, statistics array<double>"
    measured = saved(documents.select("doc_id", "text").mapInArrow(measure, schema), "statistics")
    labels = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
    labels = labels.where(~is_held_out(F.col("doc_id")))
    share = min(1.0, max_fit_rows / max(labels.count(), 1))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    fold = F.least(_remainder(F.col("doc_id")), F.lit(2)).cast("int").alias("fold")
    model = fit_quality(saved(measured.join(labels, "doc_id").select("statistics", "quality", fold), "labelled"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["doc_id"], pa.array(model.score(_matrix(batch["statistics"])))], ["doc_id", "score"])

    scored = measured.mapInArrow(score, schema.replace("statistics array<double>", "score double"))
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", predicted)
