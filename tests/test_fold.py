import random

from hypothesis import given, settings
from hypothesis import strategies as st

from cellmirror.operators.fold import DELETE_CELL, DELETE_ROW, PUT, resolve

SCHEMA = "row_key string, qualifier string, value string, kind string, seq long"

# (key, seq, op, cells) in arrival order; each row's final cells after folding
ORDERED = [
    ("a", 1, "insert", {"x": "1", "y": "1"}),
    ("a", 2, "update", {"y": "2"}),
    ("b", 3, "insert", {"x": "1"}),
    ("b", 4, "delete", {}),
    ("c", 5, "insert", {"x": "1", "y": "1"}),
    ("c", 6, "delete", {}),
    ("c", 7, "insert", {"x": "3"}),
    ("d", 8, "update", {"y": "4"}),
    ("e", 9, "delete", {}),
    ("f", 10, "insert", {"x": "1"}),
    ("f", 11, "update", {"x": None}),
    ("g", 13, "update", {"x": "new"}),
    ("g", 12, "update", {"x": "old"}),
]
EXPECTED = {
    "a": {"x": "1", "y": "2"},
    "c": {"x": "3"},
    "d": {"y": "4"},
    "f": {"x": None},
    "g": {"x": "new"},
}


def _events(changes):
    rows = []
    for key, seq, op, cells in changes:
        if op == "delete":
            rows.append((key, None, None, DELETE_ROW, seq))
        else:
            rows.extend((key, q, v, PUT, seq) for q, v in cells.items())
    return rows


def _state(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    live = resolve(df, ["row_key"]).where(f"kind = '{PUT}'").collect()
    out = {}
    for r in live:
        out.setdefault(r.row_key, {})[r.qualifier] = r.value
    return out


def test_ordered_changes(spark):
    assert _state(spark, _events(ORDERED)) == EXPECTED


def test_delivered_twice_gives_the_same_state(spark):
    events = _events(ORDERED)
    assert _state(spark, events + events) == EXPECTED


def test_compacted_state_accepts_later_events(spark):
    events = _events(ORDERED)
    first, later = events[:9], events[9:]
    compacted = resolve(spark.createDataFrame(first, SCHEMA), ["row_key"])
    merged = compacted.unionByName(spark.createDataFrame(later, SCHEMA))
    live = resolve(merged, ["row_key"]).where(f"kind = '{PUT}'").collect()
    got = {}
    for r in live:
        got.setdefault(r.row_key, {})[r.qualifier] = r.value
    assert got == EXPECTED


def test_cell_markers_mask_older_puts(spark):
    rows = [
        ("k", "x", "1", PUT, 1),
        ("k", "x", None, DELETE_CELL, 2),
        ("k", "y", "1", PUT, 2),
        ("k", "y", None, DELETE_CELL, 2),
        ("k", "z", "1", PUT, 3),
    ]
    assert _state(spark, rows) == {"k": {"z": "1"}}


def replay(changes):
    """Sequential reference: apply changes one by one in seq order."""
    state = {}
    for key, seq, op, cells in sorted(changes, key=lambda c: c[1]):
        if op == "delete":
            state.pop(key, None)
        else:
            state.setdefault(key, {}).update(cells)
    return {k: v for k, v in state.items() if v}


change = st.tuples(
    st.sampled_from("pqr"),
    st.sampled_from(["insert", "update", "delete"]),
    st.dictionaries(st.sampled_from("xyz"), st.one_of(st.none(), st.sampled_from(["0", "1", "2"])), max_size=3),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(change, max_size=12), st.randoms(use_true_random=False))
def test_fold_equals_sequential_replay_in_any_order(spark, changes, rnd):
    numbered = [(k, i, op, cells) for i, (k, op, cells) in enumerate(changes)]
    shuffled = numbered[:]
    rnd.shuffle(shuffled)
    assert _state(spark, _events(shuffled)) == replay(numbered)


def test_random_batches_of_a_long_history(spark):
    rnd = random.Random(7)
    changes = [
        (rnd.choice("abcdef"), i, rnd.choice(["insert", "update", "update", "delete"]), {rnd.choice("xyz"): str(rnd.randint(0, 9))})
        for i in range(400)
    ]
    events = _events(changes)
    rnd.shuffle(events)
    assert _state(spark, events) == replay(changes)


def test_compaction_savings_counts(spark, data_dir):
    from cellmirror.plans import changes

    folder = str(data_dir / "sf0.001")
    got = {(r.namespace, r.table_name): r for r in changes.compaction_savings(spark, folder).collect()}
    events = changes.state_events(spark.read.parquet(f"{folder}/change_records.parquet")).collect()
    compacted = changes.compact_mutation_log(spark, folder).collect()
    for key, row in got.items():
        assert row.n_events == sum(1 for e in events if (e.namespace, e.table_name) == key)
        kept = [c for c in compacted if (c.namespace, c.table_name) == key]
        assert row.n_kept == len(kept) and row.n_tombstones == sum(1 for c in kept if c.qualifier is None)
        assert 0 < row.kept_ratio <= 1
