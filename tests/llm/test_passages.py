from collections import Counter

import numpy as np
import pyarrow as pa

from cellmirror.llm.passages import Windows, remove_repeated_passages


def plain_removal(texts, width):
    words = [(t or "").encode().split() for t in texts]
    windows = Counter(tuple(w[i : i + width]) for w in words for i in range(len(w) - width + 1))
    for w in words:
        covered = [False] * len(w)
        for i in range(len(w) - width + 1):
            if windows[tuple(w[i : i + width])] > 1:
                covered[i : i + width] = [True] * width
        yield b" ".join(x for x, c in zip(w, covered, strict=True) if not c).decode(), len(w), sum(covered)


def test_equals_brute_force(documents):
    rng = np.random.default_rng(0)
    shared = [f"s{i}" for i in range(12)]
    texts = [None, "", "  ", "short", " ".join(shared), "x " * 60]
    for i in range(60):
        words = [f"w{x}" for x in rng.integers(0, 500, rng.integers(0, 80))]
        at = int(rng.integers(0, len(words) + 1))
        texts.append("\n ".join(words[:at] + shared[: int(rng.integers(5, 13))] * (i % 2) + words[at:]))
    # two bits of sketch per window, or next to none: the result is the same
    for bits in (30, 5):
        rows = remove_repeated_passages(documents(texts), width=7, max_sketch_bits=bits).orderBy("doc_id").collect()
        assert [(r.text, r.n_words, r.n_removed) for r in rows] == list(plain_removal(texts, 7))


def test_repeated_rows_and_empty_table(documents):
    table = documents([" ".join(f"w{i}" for i in range(9))])
    assert [r.n_removed for r in remove_repeated_passages(table.union(table), width=7).collect()] == [9, 9]
    assert remove_repeated_passages(documents([])).count() == 0


def test_sketch_holds_few_anchors_and_misses_no_repeated_window():
    rng = np.random.default_rng(1)
    words = [f"w{x}" for x in rng.integers(0, 5000, 6000)]
    texts = pa.array([" ".join(words), None, " ".join(words[100:160]), "x " * 50])
    windows = Windows(texts, 35)
    assert len(windows.distinct_anchors()) < len(windows.spots) / 7
    counts = Counter(windows.distinct_anchors().tolist())
    a, _ = windows.hashes(windows.spots)
    seen = Counter(a.tolist())
    repeated = [anchor for hash_, anchor in zip(a.tolist(), windows.anchors().tolist(), strict=True) if seen[hash_] > 1]
    assert len(repeated) == 2 * 26 + 16 and all(counts[anchor] > 1 for anchor in repeated)
