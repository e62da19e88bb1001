"""The prefix trie of conversations against one built from Python tuples.  All conversations are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from cellmirror.llm.prefixes import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, key string, depth int"


def plain_trie(threads):
    """Rows of the trie of ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for conv in sorted(threads):
        for d in range(len(threads[conv]) + 1):
            members[tuple(threads[conv][:d])].append(conv)
    rows = []
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = sum(not any(len(x) > len(m) and x[: len(m)] == m for x in below) for m in below)
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        ends = ",".join(str(c) for c in convs if len(threads[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.append((convs[0], len(node), parent, len(convs), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(spark, threads, **options):
    rows = [(c, i, role, text, "x", 7) for c, turns in threads.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in threads], "conv_id long")
    return sorted(map(tuple, prefix_trie(spark.createDataFrame(rows, TURNS), ids, **options).collect()), key=str)


@pytest.mark.parametrize("shard_turns", [5, 40, 1 << 20])
def test_trie_equals_a_plain_one(spark, shard_turns):
    rng = random.Random(shard_turns)
    turns = [("user", "hi"), ("user", "hé"), ("bot", ""), ("bot", "yes")]
    threads = {c: [rng.choice(turns) for _ in range(rng.randrange(6))] for c in rng.sample(range(-50, 1000), 120)}
    threads |= {2000 + c: [turns[0], turns[2]] for c in range(90)}  # copies that fill several ranges
    threads[5000] = [rng.choice(turns[:2]) for _ in range(40)]  # goes on in the next matrices
    threads[5001] = [*threads[5000][:20], turns[3]]
    assert found(spark, threads, shard_turns=shard_turns) == plain_trie(threads)


def test_odd_rows(spark):
    rows = [(1, None, None, None, "a", 1), (1, 5, "bot", "x", "a", 1), (2, 0, "", "", "a", 1), (2, 1, "bot", "x", "a", 1), (None, 0, "user", "x", "a", 1)]
    trie = prefix_trie(spark.createDataFrame(rows, TURNS)).orderBy("depth").collect()
    assert [(r.depth, r.n_convs, r.n_children, r.saved_bytes) for r in trie] == [(0, 2, 1, 1), (1, 2, 1, 1), (2, 2, 0, 1)]
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_only_conversations_without_turns(spark):
    assert found(spark, {3: [], 1: []}) == plain_trie({3: [], 1: []})
