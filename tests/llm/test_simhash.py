import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cellmirror.llm.links import connected_components
from cellmirror.llm.simhash import close_links, fingerprint, near_duplicates


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "One", "one TWO", "É a b c d É a b", "w " * 500, "a\x0bb\tc d"])
def test_fingerprint(text):
    assert fingerprint(text.encode()) == plain_fingerprint(text)


def components(values, distance):
    root = list(range(len(values)))
    for i, j in combinations(range(len(values)), 2):
        if bin(values[i] ^ values[j]).count("1") <= distance and root[i] != root[j]:
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    return root


@pytest.mark.parametrize(("distance", "max_rows"), [(2, 4096), (2, 6), (1, 4), (3, 6)])
def test_trie_join_finds_the_components_of_all_close_pairs(spark, distance, max_rows):
    """Also when node pairs are so large that they are split, over several levels."""
    rng = np.random.default_rng(distance)
    values = {0, 2**64 - 1}
    for centre in rng.integers(0, 2**63, 12).tolist():
        values |= {centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 64, (12, 2))}
    values = sorted(values)
    signed = [(i, v - 2**64 if v >= 2**63 else v) for i, v in enumerate(values)]
    links = close_links(spark.createDataFrame(signed, "doc_id long, fingerprint long"), distance, max_rows)
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert [found.get(i, i) for i in range(len(values))] == components(values, distance)


def test_groups_with_nulls_copies_and_repeated_rows(documents):
    text = " ".join(f"word{i}" for i in range(400))
    table = documents([None, "", text, text + " more", "something else entirely", text.upper()])
    rows = near_duplicates(table.union(table.where("doc_id = 2"))).orderBy("doc_id").collect()
    assert [r.component_id for r in rows if r.doc_id != 3] == [0, 0, 2, 2, 4, 2]
    assert rows[0].fingerprint == "0" * 16
    assert near_duplicates(documents([])).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (70, 71)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {**dict.fromkeys(range(1, 61), 0), 71: 70}
