"""Range reads, states in time, counted rows and erasure against plain replays of random changes.  All rows are made up."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellmirror.operators.reads import with_covering_read
from cellmirror.plans.erasure import erase_values
from cellmirror.plans.invoices import check_live_replica, state_at
from cellmirror.plans.keyless import counted_state
from cellmirror.sources.catalog import table_spec

FIELD = "array<struct<encoding: string, fieldname: string, type: string, value: binary, isPrimary: boolean>>"
RECORDS = f"record_id string, record_type string, db string, table_name string, timestamp string, primary string, fields {FIELD}, kafka_partition int, kafka_offset long"
ROWS = "id long, name string, n int"
READS = [(1, 0, 9, 20, 35), (2, 10, 14, 30, 60), (3, 15, 40, 55, 55)]  # read_no, ids, positions


@pytest.fixture(scope="module")
def spec(spark):
    columns = [("app", "things", "id", 1, "bigint", "bigint", "PRI", "NO"), ("app", "things", "name", 2, "varchar", "varchar(9)", "", "YES"), ("app", "things", "n", 3, "int", "int", "", "YES")]
    schema = "table_schema string, table_name string, column_name string, ordinal_position int, data_type string, column_type string, column_key string, is_nullable string"
    return table_spec(spark.createDataFrame(columns, schema), "app", "things")


def field(name, value):
    return ("utf8", name, "text", b"" if value is None else str(value).encode(), name == "id")


def make_changes(seed, count=90):
    """Changes as ``(seq, op, new row, old id)``; an update may send one column only, or move the row to another id."""
    rng, out = random.Random(seed), []
    for seq in range(1, count):
        new = {"id": rng.randrange(45), "name": rng.choice(["a", "b", ""]), "n": rng.choice([None, 1, 2, "x"])}
        op = rng.choice(["insert", "update", "update", "delete"])
        if op == "update" and rng.random() < 0.6:
            del new[rng.choice(["name", "n"])]
        out.append((seq, op, new, rng.randrange(45) if op == "update" and rng.random() < 0.2 else new["id"]))
    return out


def as_records(spark, changes, copies=1):
    rows = []
    for seq, op, new, old in changes:
        fields = [field(k, v) for k, v in new.items()]
        if op == "update":
            fields = [f for k, v in new.items() for f in (field(k, v), field(k, old if k == "id" else v))]
        rows += [(str(seq), op, "app", "Things", str(1000 + seq // 3), "id", fields, 0, seq)] * copies
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, RECORDS)


def replay(state, change):
    seq, op, new, old = change
    if op == "delete":
        state.pop(new["id"], None)
        return
    if old != new["id"]:
        state.pop(old, None)
    row = dict(state.get(new["id"], {"name": None, "n": None}))
    row |= {k: (None if v == "x" else v) for k, v in new.items() if k != "id"}  # x is no number
    state[new["id"]] = row


def plain(state):
    return {(i, r["name"], r["n"]) for i, r in state.items()}


def read_of(i):
    return next((r for r in READS if r[1] <= i <= r[2]), None)


def reads(spark):
    return spark.createDataFrame(READS, "read_no long, first_id long, last_id long, before_record_id long, after_record_id long")


def test_each_id_finds_its_read(spark):
    rows = with_covering_read(spark.range(-3, 60), F.col("id"), reads(spark), ["read_no"]).collect()
    assert {r.id: r.read_no for r in rows} == {i: read_of(i) and read_of(i)[0] for i in range(-3, 60)} and len(rows) == 63


@pytest.mark.parametrize("seed", [3, 4])
def test_live_check_allows_every_state_during_the_read(spark, spec, seed):
    changes, rng = make_changes(seed), random.Random(seed)
    states, state = [{}], {}
    for change in changes:
        replay(state, change)
        states.append({i: dict(r) for i, r in state.items()})
    found, expected = [], {}
    for i in range(41):
        no, _, _, before, after = read_of(i)
        seen = [s.get(i) for s in states[before : after + 1]]
        row = rng.choice([rng.choice(seen), None, {"name": "other", "n": 5}, {"name": "a", "n": 1}])
        if row is not None:
            found.append((i, row["name"] or rng.choice([None, ""]), row["n"]))  # NULL text equals empty text
        same = [None if s is None else (s["name"] or "", s["n"]) for s in seen]
        if (None if row is None else (row["name"] or "", row["n"])) not in same:
            expected[i] = (no, "only_replica" if row is None else "only_source" if not any(seen) else "different")
    checked = check_live_replica(spark.createDataFrame(found, ROWS), reads(spark), as_records(spark, changes, 2), spec)
    assert {r.id: (r.read_no, r.problem) for r in checked.collect()} == expected and expected


def test_state_at_a_time_equals_a_replay(spark, spec):
    changes, base = make_changes(5), {i: {"name": "s", "n": -i} for i in range(0, 45, 2)}
    probes = [(k, i, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=at)) for k, (i, at) in enumerate((i, at) for i in range(46) for at in (900, 1001, 1011, 1029, 2000))]
    expected = {}
    for k, i, at in probes:
        state = {j: dict(r) for j, r in base.items()}
        for change in changes:
            if 1000 + change[0] // 3 <= (at - dt.datetime(1970, 1, 1)).total_seconds():
                replay(state, change)
        row = state.get(i)
        expected[k] = (row is not None, row and row["name"], row and row["n"])
    expected |= {998: (False, None, None), 999: (False, None, None)}
    asked = spark.createDataFrame([*probes, (998, None, probes[0][2]), (999, 2, None)], "k long, thing long, at timestamp")
    snapshot = spark.createDataFrame([(i, r["name"], r["n"]) for i, r in base.items()], ROWS)
    rows = state_at(asked, "thing", "at", snapshot, as_records(spark, changes, 2), spec, ["name", "n"]).collect()
    assert {r.k: (r.found, r.name, r.n) for r in rows} == expected and len(rows) == len(expected)


def test_counted_rows_equal_a_replay(spark, spec):
    changes = [(seq, op, {"id": new["id"] % 3, "name": new.get("name"), "n": 1}, new["id"] % 3) for seq, op, new, _ in make_changes(6)]
    held = [(i % 3, name, 1) for i in range(12) for name in ("a", None)]
    copies = Counter((i, name or "", n) for i, name, n in held)
    for _, op, new, _ in changes:
        copies[new["id"], new["name"] or "", 1] += {"insert": 1, "update": 0, "delete": -1}[op]
    rows = counted_state(spark.createDataFrame(held, ROWS), as_records(spark, changes, 2), spec).collect()
    assert {(r.id, r.name, r.n): r.n_copies for r in rows} == {k: v for k, v in copies.items() if v > 0}


def test_erasure_empties_only_images_of_erased_ids(spark):
    def record(offset, op, *fields):
        return (str(offset), op, None, "any", "1", "id", [field(n, v) for n, v in fields] if fields else None, 0, offset)

    rows = [
        record(1, "insert", ("id", 7), ("Owner", 5), ("mail", "x")),
        record(2, "update", ("owner", 5), ("owner", 6), ("mail", "new"), ("mail", "old")),
        record(3, "update", ("owner", 6), ("owner", "5"), ("mail", "new"), ("mail", "old")),
        record(4, "ddl", ("owner", "05"), ("owner", 6), ("mail", "x")),
        record(5, "insert", ("owner", "none"), ("mail", "x")),
        record(6, "delete"),
    ]
    feed = spark.createDataFrame([*rows, rows[0]], RECORDS)
    cleaned = erase_values(feed, spark.createDataFrame([(5,)], "id long"), "owner")
    values = {r.kafka_offset: r.fields and [bytes(f.value).decode() for f in r.fields] for r in cleaned.collect()}
    assert values == {1: ["7", "5", ""], 2: ["5", "6", "", "old"], 3: ["6", "5", "new", ""], 4: ["05", "6", ""], 5: ["none", "x"], 6: None}
    assert cleaned.count() == 6 and cleaned.schema == feed.schema
    assert erase_values(cleaned, spark.createDataFrame([(5,)], "id long"), "owner").exceptAll(cleaned).count() == 0
