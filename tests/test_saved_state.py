"""A saved state that later events are merged into, bucket by bucket.  All rows are made up."""

import uuid

from cellmirror.plans.changes import compact, merge_into_state, save_state

EVENTS = "namespace string, table_name string, row_key binary, qualifier string, value binary, kind string, seq long, pos int"


def test_only_touched_buckets_are_rewritten(spark, tmp_path):
    put = lambda key, value, seq: ("ns", "t", str(key).encode(), "q", value, "put", seq, 0)
    first = spark.createDataFrame([put(i, b"old", i + 1) for i in range(60)], EVENTS)
    later = spark.createDataFrame([put(7, b"new", 100), put(99, b"new", 101), put(3, b"late", 2), ("ns", "t", b"5", None, None, "delete_row", 90, 0)], EVENTS)
    table = f"state_{uuid.uuid4().hex[:8]}"
    save_state(compact(first), table, str(tmp_path), buckets=40)
    before = set(spark.table(table).inputFiles())
    content = lambda df: sorted((bytes(r.row_key), r.qualifier or "", bytes(r.value or b""), r.seq) for r in df.collect())
    for _ in range(2):  # the second time changes nothing
        merge_into_state(later, table, str(tmp_path), buckets=40)
        assert content(spark.table(table)) == content(compact(first.unionByName(later)))
    after = set(spark.table(table).inputFiles())
    assert len(before - after) <= 4 and len(before & after) >= len(before) - 4 > 20
    spark.sql(f"DROP TABLE {table}")
