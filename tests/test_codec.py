import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellmirror.functions import codec

# stored layouts of single values
VECTORS = [
    (T.LongType(), 5, "0000000000000005"),
    (T.LongType(), -1, "FFFFFFFFFFFFFFFF"),
    (T.IntegerType(), -2, "FFFFFFFE"),
    (T.ByteType(), -2, "FFFE"),
    (T.ShortType(), 12, "3132"),
    (T.DoubleType(), 1.5, "3FF8000000000000"),
    (T.FloatType(), 1.5, "3FC00000"),
    (T.BooleanType(), True, "FF"),
    (T.BooleanType(), False, "00"),
    (T.StringType(), "é", "C3A9"),
    (T.DecimalType(10, 2), Decimal("123.45"), "000000023039"),
    (T.DecimalType(10, 2), Decimal("-1.00"), "000000029C"),
    (T.DecimalType(10, 2), Decimal("1.28"), "000000020080"),
    (T.DecimalType(10, 2), Decimal("0.00"), "0000000200"),
    (T.DecimalType(30, 2), Decimal("-1.00"), "000000029C"),
    (T.DecimalType(30, 2), Decimal("1.28"), "000000020080"),
    (T.DateType(), dt.date(2020, 1, 1), "2020-01-01".encode().hex().upper()),
    (T.TimestampType(), dt.datetime(2020, 1, 1), "2020-01-01 00:00:00.0".encode().hex().upper()),
    (T.TimestampType(), dt.datetime(2020, 1, 1, 0, 0, 10, 120000), "2020-01-01 00:00:10.12".encode().hex().upper()),
    (T.BinaryType(), b"\x00\xff", "00FF"),
]


@pytest.mark.parametrize("dtype,value,expected", VECTORS)
def test_encode_layouts(spark, dtype, value, expected):
    df = spark.createDataFrame([(value,)], T.StructType([T.StructField("c", dtype)]))
    got = df.select(F.hex(codec.encode_value(F.col("c"), dtype))).first()[0]
    assert got == expected


@pytest.mark.parametrize("dtype,value,expected", [v for v in VECTORS if not isinstance(v[0], T.DecimalType) or v[0].precision <= 18])
def test_decode_inverts_encode(spark, dtype, value, expected):
    df = spark.createDataFrame([(bytearray.fromhex(expected),)], "v binary")
    got = df.select(codec.decode_value(F.col("v"), dtype).alias("x")).first()[0]
    if isinstance(dtype, T.FloatType):
        assert got == pytest.approx(value)
    else:
        assert got == value


def test_null_encodes_to_null(spark):
    types = [v[0] for v in VECTORS]
    schema = T.StructType([T.StructField(f"c{i}", t) for i, t in enumerate(types)])
    df = spark.createDataFrame([tuple(None for _ in types)], schema)
    row = df.select(*[codec.encode_value(F.col(f"c{i}"), t) for i, t in enumerate(types)]).first()
    assert all(v is None for v in row)


def test_wrong_lengths_decode_to_null(spark):
    df = spark.createDataFrame([(bytearray(b"\x01\x02\x03"),), (bytearray(b""),)], "v binary")
    rows = df.select(
        codec.bytes_to_long(F.col("v")).alias("l"),
        codec.bytes_to_int(F.col("v")).alias("i"),
        codec.bytes_to_double(F.col("v")).alias("d"),
        codec.bytes_to_bool(F.col("v")).alias("b"),
        codec.decode_value(F.col("v"), T.StringType()).alias("s"),
    ).collect()
    assert [tuple(r)[:4] for r in rows] == [(None, None, None, None)] * 2
    assert rows[1].s == ""


def test_invalid_utf8_decodes_to_null(spark):
    df = spark.createDataFrame([(bytearray(b"\xff\xfe"),)], "v binary")
    assert df.select(codec.bytes_to_text(F.col("v"))).first()[0] is None


def test_timestamps_ignore_the_session_time_zone(spark):
    # 02:30 on 2026-03-08 does not exist in New York; as UTC text it is an ordinary time
    texts = ["2026-03-08 02:30:00", "2026-11-01 01:30:00.25", "1969-12-31 23:59:59.999999", "2026-13-01 00:00:00", "x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    seen = []
    for tz in ("UTC", "America/New_York", "Asia/Kathmandu"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        rows = df.select(codec.utc_timestamp_text(codec.text_to_utc_timestamp(F.col("t"))).alias("back")).collect()
        seen.append([r.back for r in rows])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seen[0] == seen[1] == seen[2] == ["2026-03-08 02:30:00.0", "2026-11-01 01:30:00.25", "1969-12-31 23:59:59.999999", None, None]


@pytest.mark.parametrize(
    ("precision", "scale", "text"),
    [
        (18, 8, "1.12345678"),
        (18, 18, "-0.123456789012345678"),
        (18, 0, "-999999999999999999"),
        (30, 2, "12345678901234567890.12"),
        (38, 10, "-9999999999999999999999999999.9999999999"),
        (38, 38, "0.12345678901234567890123456789012345678"),
    ],
)
def test_decimals_keep_every_digit(spark, precision, scale, text):
    kind = T.DecimalType(precision, scale)
    df = spark.createDataFrame([(Decimal(text),), (None,)], T.StructType([T.StructField("d", kind)]))
    rows = df.select("d", codec.decode_value(codec.encode_value(F.col("d"), kind), kind).alias("back")).collect()
    assert [r.back for r in rows] == [r.d for r in rows] == [Decimal(text), None]
