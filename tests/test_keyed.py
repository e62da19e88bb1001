
from cellmirror.operators import keyed as kd


def _cells(spark, rows):
    return spark.createDataFrame(
        rows, "namespace string, table_name string, row_key binary, family string, qualifier string, cell_ts long, cell_type string, value binary"
    )


def test_range_scan_over_text_keys(spark):
    # 1,001 rows keyed by the text of 0..1000, one cell each
    rows = [("ns", "t", str(i).encode(), "properties", "c1", 1, "Put", str(i).encode()) for i in range(1001)]
    live = kd.keyed_range_scan(_cells(spark, rows), "NS", "T", b"1", b"2")
    keys = sorted(bytes(r.row_key) for r in live.collect())
    assert len(keys) == 112
    assert keys[0] == b"1" and keys[-1] == b"199" and b"2" not in keys


def test_open_bounds(spark):
    rows = [("ns", "t", k, "f", "q", 1, "Put", b"v") for k in (b"\x00", b"\x7f", b"\x80", b"\xff")]
    cells = _cells(spark, rows)
    assert kd.keyed_range_scan(cells, "ns", "t", None, b"\x80").count() == 2
    assert kd.keyed_range_scan(cells, "ns", "t", b"\x80", None).count() == 2
    assert kd.keyed_range_scan(cells, "ns", "t", None, None).count() == 4


def test_versions_and_delete_markers(spark):
    rows = [
        ("ns", "t", b"k", "f", "a", 1, "Put", b"1"),
        ("ns", "t", b"k", "f", "a", 3, "Put", b"3"),
        ("ns", "t", b"k", "f", "b", 2, "Put", b"2"),
        ("ns", "t", b"k", "f", "b", 2, "DeleteColumn", None),
        ("ns", "t", b"k", "f", "c", 5, "Put", b"5"),
        ("ns", "t", b"k", "f", None, 4, "DeleteFamily", None),
        ("ns", "t", b"gone", "f", "a", 1, "Put", b"x"),
        ("ns", "t", b"gone", "f", None, 1, "DeleteFamily", None),
    ]
    live = {(bytes(r.row_key), r.qualifier): bytes(r.value) for r in kd.keyed_scan(_cells(spark, rows), "ns", "t").collect()}
    assert live == {(b"k", "c"): b"5"}


def test_a_family_marker_leaves_other_families(spark, tmp_path):
    rows = [
        ("ns", "t", b"k", "a", "x", 1, "Put", b"1"),
        ("ns", "t", b"k", "a", "y", 6, "Put", b"6"),
        ("ns", "t", b"k", "b", "x", 1, "Put", b"2"),
        ("ns", "t", b"k", "a", None, 5, "DeleteFamily", None),
    ]
    events = kd.cell_events(_cells(spark, rows))
    expected = {("a", "y"), ("b", "x")}
    assert {(r.family, r.qualifier) for r in kd.live_cells(events).collect()} == expected
    # the saved state keeps the marker, so an older put that comes later stays masked
    late = kd.cell_events(_cells(spark, [("ns", "t", b"k", "a", "z", 4, "Put", b"4"), ("ns", "t", b"k", "b", "z", 4, "Put", b"4")]))
    merged = kd.row_state(events).unionByName(late)
    assert {(r.family, r.qualifier) for r in kd.live_cells(merged).collect()} == expected | {("b", "z")}


def test_multi_get_answers_every_request(spark):
    cells = _cells(spark, [("ns", "t", b"a", "f", "q", 1, "Put", b"1"), ("ns", "t", b"a", "f", "r", 1, "Put", b"2")])
    requests = spark.createDataFrame(
        [(1, 0, "NS", "t", b"a"), (1, 1, "ns", "t", b"zz"), (1, 2, "ns", "t", None), (2, 0, "ns", "T", b"a")],
        "request_id long, key_pos int, namespace string, table_name string, row_key binary",
    )
    out = kd.keyed_multi_get(requests, kd.cell_events(cells)).collect()
    found = sorted((r.request_id, r.key_pos, r.found, r.qualifier) for r in out)
    assert found == [(1, 0, True, "q"), (1, 0, True, "r"), (1, 1, False, None), (1, 2, False, None), (2, 0, True, "q"), (2, 0, True, "r")]


def test_upsert_and_delete(spark):
    state = spark.createDataFrame([(b"a", "x", b"1"), (b"a", "y", b"1"), (b"b", "x", b"1")], "row_key binary, qualifier string, value binary")
    puts = spark.createDataFrame(
        [(b"a", "y", b"2", 10), (b"a", "y", b"3", 11), (b"c", "x", b"9", 5), (b"c", "x", b"9", 5)],
        "row_key binary, qualifier string, value binary, seq long",
    )
    got = {(bytes(r.row_key), r.qualifier): bytes(r.value) for r in kd.upsert(state, puts).collect()}
    assert got == {(b"a", "x"): b"1", (b"a", "y"): b"3", (b"b", "x"): b"1", (b"c", "x"): b"9"}
    keys = spark.createDataFrame([(b"b",), (b"b",), (b"missing",)], "row_key binary")
    left = {bytes(r.row_key) for r in kd.delete_rows(state, keys).collect()}
    assert left == {b"a"}


def test_key_predicate_reaches_the_scan(spark, tmp_path):
    rows = [("ns", "t", str(i).encode(), "f", "q", 1, "Put", b"v") for i in range(100)]
    path = str(tmp_path / "cells")
    _cells(spark, rows).write.parquet(path)
    plan = kd.keyed_range_scan(spark.read.parquet(path), "ns", "t", b"1", b"2")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "row_key" in plan.split("PushedFilters")[1].split("]")[0]
