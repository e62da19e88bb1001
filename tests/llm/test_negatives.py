"""Hard negatives against a search of all pairs.  All vectors are made up."""

import math

import numpy as np
import pytest

from cellmirror.llm.negatives import Bucket, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, size string, rank int"


def plain(rows, every):
    """All rows of the result, from the scores of all pairs."""
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, anchor, label in usable:
        if a % every:
            continue
        scored = sorted((-sum(map(int.__mul__, anchor, v)), i, other) for i, v, other in usable if i != a and len(v) == len(anchor))
        for ps, p in [(-s, i) for s, i, other in scored if other == label][:5]:
            hard = [(i, -s) for s, i, other in scored if other != label and 50 * ps <= -100 * s <= 95 * ps][:3]
            out += [(a, p, rank, n, ps, ns) for rank, (n, ns) in enumerate(hard, 1)]
    return sorted(out)


def mined(spark, rows, every, **options):
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    return sorted(map(tuple, mine_hard_negatives(table, f"vec_id % {every} = 0", **options).collect()))


def vectors(n, seed, size=8):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, size))
    rows = []
    for i in range(n):
        v = centres[rng.integers(5)] + rng.normal(size=size) * rng.choice([0.05, 0.6])
        rows.append((i, np.round(v * rng.choice([0.2, 1, 1, 3]), 2).astype(np.float32).tolist(), int(rng.integers(4))))
    return rows


@pytest.mark.parametrize("bucket_rows", [16, 4096])
def test_equals_a_search_of_all_pairs(spark, bucket_rows):
    rows = vectors(300, bucket_rows)
    rows += [(300 + i, rows[7][1], i % 3) for i in range(60)]  # copies: ties in every list
    rows += [(i, [0.0] * 8, 1) for i in (400, 401)] + [(410 + i, [0.5, -0.25], i % 2) for i in range(9)]
    rows += [(500, None, 1), (510, [1.0] * 8, None), (520, [float("nan")] * 8, 1), (530, [None, *[1.0] * 7], 1), (540, [], 2)]
    assert mined(spark, rows, 10, bucket_rows=bucket_rows) == plain(rows, 10)


def test_candidates_hold_every_row_that_reaches_the_score():
    rng = np.random.default_rng(3)
    data = rng.normal(size=(500, 6))
    data = np.round(100 * data / np.linalg.norm(data, axis=1, keepdims=True)).astype(np.int64)
    bucket, skipped = Bucket(np.arange(500), np.zeros(500), data), 0
    for anchor in data[:60]:
        scores = data @ anchor
        for place in (1, 2, 20, 200):
            least = np.sort(scores)[-place]
            rows = np.arange(500)[bucket.candidates(anchor, least)]
            assert set(np.flatnonzero(scores >= least)) <= set(rows)
            skipped += (500 - len(rows)) * (place < 20)
    assert skipped > 0.9 * 2 * 60 * 500  # the two highest scores need few rows


def test_empty_tables_and_long_vectors(spark):
    assert mined(spark, [], 1) == []
    huge = [(0, [3e38, 1.0], 1), (1, [1.0, 1.0], 1), (2, [1.0, 0.0], 2)]
    assert mined(spark, huge, 1) == plain(huge[1:], 1)
