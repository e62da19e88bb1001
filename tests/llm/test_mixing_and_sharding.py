from collections import Counter

import pytest

from cellmirror.llm.mixing import sized_documents, source_targets, words_taken
from cellmirror.llm.sharding import document_digests, shuffle_into_shards, shuffled_positions


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = {}, sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        level = left / max(1, sum(weight[s] for s in open_))
        over = [s for s in open_ if weight[s] * level > most * sizes[s]]
        if not over:
            return full | {s: weight[s] * level for s in open_}
        full |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, None: 100}, {"a": 1, "b": 50, "c": 900, "é": 40, "z": 0}, {"only": 7}])
def test_targets_stop_at_three_times_a_source(spark, sizes):
    rows = source_targets(spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")).collect()
    assert {r.source: pytest.approx(r.target) for r in rows} == plain_targets(sizes)


def test_words_taken_come_near_the_targets(documents):
    texts = [None, "", "one"] + [" ".join(["word"] * (1 + i * 37 % 90)) for i in range(300)]
    sources = [None if i % 17 == 0 else f"s{i % 5 if i % 2 else 0}" for i in range(len(texts))]
    sizes = sized_documents(documents(texts, sources))
    rows, again = words_taken(sizes).collect(), words_taken(sizes.repartition(3)).collect()
    assert sorted(rows) == sorted(again) and len(rows) == len(texts)
    taken, targets = Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        taken[sources[r.doc_id]] += r.taken
        targets[sources[r.doc_id]] = r.target
    assert all(abs(taken[s] - t) <= max(8, 0.01 * t) for s, t in targets.items())
    assert words_taken(sizes.limit(0)).count() == 0


@pytest.mark.parametrize("count", [0, 1, 2, 3, 10, 97, 400, 401])
def test_positions_are_a_permutation(spark, count):
    found = [r.position for r in shuffled_positions(spark.range(count), "id", count, seed=3).collect()]
    assert sorted(found) == list(range(count))


def test_shards_are_even_and_reproducible(documents):
    digests = document_digests(documents([None, "", "é"] + ["same"] * 50))
    rows = shuffle_into_shards(digests, "doc_id", 8).collect()
    assert sorted(rows) == sorted(shuffle_into_shards(digests.repartition(5), "doc_id", 8).collect())
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(8)}
    assert all(v == list(range(len(v))) and len(v) in (6, 7) for v in slots.values())
    assert {r.doc_id: r["size"] for r in rows if r.doc_id < 3} == {0: 1, 1: 1, 2: 3}


def test_shards_keep_columns_of_any_name(spark):
    names = ["part", "inside", "before", "row_number", "position", "key", "row", "_high"]
    rows = spark.range(50).selectExpr("id", *(f"id + {i} AS `{n}`" for i, n in enumerate(names)))
    placed = shuffle_into_shards(rows, "id", 7).collect()
    assert placed[0].asDict().keys() == {"id", *names, "shard", "slot"}
    assert all(r[n] == r.id + i for r in placed for i, n in enumerate(names))
    assert sorted(Counter(r.shard for r in placed).values()) == [7] * 6 + [8]
