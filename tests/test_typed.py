"""Typed replicas on small made-up change records."""

from pyspark.sql import functions as F

from cellmirror.functions.envelope import ENVELOPE_TYPE
from cellmirror.functions.sqltypes import parse_text_value
from cellmirror.operators.typed import merge_snapshot, retyped
from cellmirror.sources.catalog import SourceColumn, TableSpec

SPEC = TableSpec(
    "shop",
    "items",
    (SourceColumn("id", "bigint", "bigint(20)", 1), SourceColumn("name", "varchar", "varchar(20)", 2), SourceColumn("qty", "int", "int(11)", 3)),
    ("id",),
)


def _field(name, value, key=False):
    return {"encoding": "utf8", "fieldname": name, "type": "x", "value": value, "isPrimary": key}


def _record(rid, op, fields):
    base = {f.name: None for f in ENVELOPE_TYPE.fields}
    base.update(
        record_id=str(rid), instance="i", source_type="s", source_category="c", timestamp="0", checkpoint="0",
        record_type=op, db="shop", table_name="items", primary="id", fields=fields,
    )
    return base


def _records(spark, rows):
    df = spark.createDataFrame([_record(*r) for r in rows], ENVELOPE_TYPE)
    return df.withColumn("kafka_partition", F.lit(0)).withColumn("kafka_offset", F.col("record_id").cast("long"))


def test_merge_rules(spark):
    snapshot = spark.createDataFrame([(1, "one", 10), (2, "two", 20), (3, "three", 30)], "id bigint, name string, qty int")
    changes = _records(
        spark,
        [
            # partial update keeps other columns; an empty text value means ''
            (10, "update", [_field("id", b"1", True), _field("id", b"1", True), _field("name", b"", False), _field("name", b"one", False)]),
            # a key change moves row 2 to 22 and deletes 2
            (11, "update", [_field("id", b"22", True), _field("id", b"2", True), _field("qty", b"21"), _field("qty", b"20")]),
            # delete then re-insert with fewer columns: old cells do not return
            (12, "delete", [_field("id", b"3", True), _field("name", b"three"), _field("qty", b"30")]),
            (13, "insert", [_field("id", b"3", True), _field("qty", b"")]),
            # an update of a missing row creates it; unknown fields are ignored
            (14, "update", [_field("id", b"4", True), _field("id", b"4", True), _field("colour", b"red"), _field("colour", b"")]),
            # no key field: cannot be addressed, skipped
            (15, "update", [_field("qty", b"99"), _field("qty", b"1")]),
            # applied out of arrival order by record id
            (9, "update", [_field("id", b"1", True), _field("id", b"1", True), _field("qty", b"11"), _field("qty", b"10")]),
        ],
    )
    got = {tuple(r) for r in merge_snapshot(snapshot, changes, SPEC).collect()}
    assert got == {(1, "", 11), (22, None, 21), (3, None, None), (4, None, None)}


def test_no_snapshot(spark):
    changes = _records(spark, [(1, "insert", [_field("id", b"7", True), _field("name", b"x"), _field("qty", b"3")])])
    assert [tuple(r) for r in merge_snapshot(None, changes, SPEC).collect()] == [(7, "x", 3)]


def test_the_text_of_a_time_parses_the_change_value_once(spark):
    rows = spark.createDataFrame([(bytearray(b"2026-03-01 10:00:00.50"),), (bytearray(b"2026-02-30 10:00:00"),)], "raw binary")
    value, _ = retyped(F.col("raw"), SourceColumn("at", "datetime", "datetime", 1))
    assert [r.v and bytes(r.v) for r in rows.select(value.alias("v")).collect()] == [b"2026-03-01 10:00:00.5", None]
    parses = lambda c: rows.select(c.alias("v"))._jdf.queryExecution().analyzed().toString().count("regexp_extract(")
    assert parses(value) == parses(parse_text_value(F.col("raw"), "datetime")) > 0
