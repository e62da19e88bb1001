"""Language-model scores against a plain count of n-grams, one word at a time.  All texts are made up."""

import math
import random
from collections import Counter

import pytest

from cellmirror.llm.scoring import score_texts

HELD_OUT = "doc_id % 3 = 2"


def plain_scores(texts, order, strength):
    """``n_tokens, n_known, train_tokens, base_score, score`` of each text."""
    tokens = [[w for w in (t or "").lower().encode().split()] + [None] for t in texts]
    trained = [t for i, t in enumerate(tokens) if i % 3 != 2]
    grams = Counter()
    for words in trained:
        line = [None, *words]
        for i in range(1, len(line)):
            grams[(line[i],)] += 1
            for n in range(2, order + 1):
                if i - n + 1 >= 0:
                    grams[tuple(line[i - n + 1 : i + 1])] += 1
    total, types = sum(map(len, trained)), sum(len(g) == 1 for g in grams)

    def probability(history, word):
        if not history:
            return (grams[(word,)] + 1) / (total + types + 1)
        shorter = probability(history[1:], word)
        seen = grams[history]
        return (grams[(*history, word)] + strength * shorter) / (seen + strength)

    out = []
    for words in tokens:
        line = [None, *words]
        score = sum(math.log10(probability(tuple(line[max(0, i - order + 1) : i]), line[i])) for i in range(1, len(line)))
        base = sum(math.log10(probability((), w)) for w in words)
        out.append((len(words), sum(grams[(w,)] > 0 for w in words), total, base, score))
    return out


def random_texts(n, seed):
    rng = random.Random(seed)
    words = ["a", "A", "bé", "cat", "Dog x", "e", "f"]
    return ["", None, " \t\n", "zzz only here", *(" ".join(rng.choices(words, [9, 3, 3, 2, 2, 1, 1], k=rng.randrange(1, 40))) for _ in range(n))]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_a_plain_model(spark, documents, order):
    texts = [*random_texts(60, order), "a bé " * 900]  # the last one spans several lanes
    found = {r[0]: r[2:] for r in score_texts(documents(texts).repartition(3), HELD_OUT, order, 4.0, block_bytes=300, range_grams=20).collect()}
    assert len(found) == len(texts)
    for i, expected in enumerate(plain_scores(texts, order, 4.0)):
        assert found[i][:3] == expected[:3]
        assert found[i][3:] == pytest.approx(expected[3:], rel=1e-9)


def test_a_longer_history_predicts_held_out_texts_better(documents):
    rng = random.Random(5)
    follows = {w: rng.sample("abcdefgh", 2) for w in "abcdefgh"}

    def walk():
        word, out = "a", []
        for _ in range(80):
            word = rng.choice(follows[word])
            out.append(word)
        return " ".join(out)

    rows = score_texts(documents([walk() for _ in range(30)]), HELD_OUT).where("held_out").collect()
    assert rows and all(r.score > r.base_score for r in rows)


def test_repeated_rows_null_ids_and_other_columns(spark):
    rows = [(None, "a b", 1), (3, "a b", 2), (3, "a b", 2), (5, None, None)]
    table = spark.createDataFrame(rows, "doc_id int, text string, codes int")
    scored = score_texts(table, HELD_OUT).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.held_out, r.n_tokens) for r in scored) == [(False, 3, False, 3), (False, 3, False, 3), (False, 5, True, 1), (True, 0, False, 3)]
    assert score_texts(table.where("false"), HELD_OUT).count() == 0
    # nothing to learn from
    assert {(r.train_tokens, r.score) for r in score_texts(table, "true").collect()} == {(0, 0.0)}
