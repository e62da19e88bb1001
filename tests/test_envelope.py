import pyarrow as pa
from pyspark.sql import functions as F

from cellmirror.functions.envelope import ENVELOPE_COLUMNS, decode_batch, decode_envelopes, encode_envelope

# a made-up message: ids "1", "i", "s", "c", "0", "0", insert into d.t keyed by id, one int field
MESSAGE = bytes.fromhex(
    "0231026902730263023002300C696E7365727400026400027402000469640200010002087574663804696406696E7402370100"
)


def _frame(spark, values):
    return spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "kafka_partition int, kafka_offset long, value binary")


def test_reference_message_decodes(spark):
    row = decode_envelopes(_frame(spark, [MESSAGE])).first()
    assert row.decode_error is None
    assert (row.record_id, row.record_type, row.db, row.table_name, row.primary) == ("1", "insert", "d", "t", "id")
    assert row.record_recording is None and row.fields_enc is None and row.isFirstInLogevent is True
    assert [tuple(f) for f in row.fields] == [("utf8", "id", "int", b"7", True)]


def test_reencode_is_byte_exact(spark):
    dec = decode_envelopes(_frame(spark, [MESSAGE]))
    assert bytes(dec.select(encode_envelope().alias("v")).first().v) == MESSAGE


def test_lengths_of_every_size_encode_without_array_functions(spark):
    sizes = [0, 1, 63, 64, 8191, 8192, 1048575, 1048576]
    record = decode_envelopes(_frame(spark, [MESSAGE])).drop("db")
    long = record.crossJoin(spark.createDataFrame([(n,) for n in sizes], "n int")).withColumn("db", F.repeat(F.lit("d"), F.col("n")))
    encoded = long.select("kafka_partition", F.col("n").cast("long").alias("kafka_offset"), encode_envelope().alias("value"))
    back = decode_envelopes(encoded).select("kafka_offset", F.length("db"), "decode_error").collect()
    assert sorted(map(tuple, back)) == [(n, n, None) for n in sizes]
    assert "sequence(" not in encoded._jdf.queryExecution().analyzed().toString()


def test_bad_messages_are_reported(spark):
    values = [None, b"", MESSAGE[:-3], MESSAGE + b"\x00", b"\x01\x02", MESSAGE.replace(b"\x00\x02\x64", b"\x04\x02\x64", 1)]
    errors = [r.decode_error for r in decode_envelopes(_frame(spark, values)).orderBy("kafka_offset").collect()]
    assert errors[0] == "null_value"
    assert errors[1] == "empty_value"
    assert all(e and e.startswith("undecodable") for e in errors[2:])


def test_array_in_several_blocks(spark):
    # the fields array written as two blocks, the second with a negative count and a byte size
    head = MESSAGE[: MESSAGE.index(b"\x00\x02\x08utf8")]
    item = bytes.fromhex("087574663804696406696E74023701")
    two_blocks = head + b"\x00" + b"\x02" + item + b"\x01" + bytes([len(item) * 2]) + item + b"\x00"
    row = decode_envelopes(_frame(spark, [two_blocks])).first()
    assert row.decode_error is None and len(row.fields) == 2


def test_round_trip_of_landed_records(spark, data_dir):
    recs = spark.read.parquet(str(data_dir / "sf0.001" / "change_records.parquet"))
    enc = recs.select("kafka_partition", "kafka_offset", *ENVELOPE_COLUMNS).withColumn("value", encode_envelope())
    back = decode_envelopes(enc.select("kafka_partition", "kafka_offset", "value"))
    assert back.where(F.col("decode_error").isNotNull()).count() == 0
    original = recs.select("kafka_partition", "kafka_offset", *ENVELOPE_COLUMNS)
    assert back.drop("decode_error").exceptAll(original).count() == 0
    assert original.exceptAll(back.drop("decode_error")).count() == 0


def test_corrupted_messages_never_fail_the_batch(spark):
    import random

    rnd = random.Random(5)
    values = []
    for _ in range(300):
        # made-up corruption of a valid message: flipped bytes, cuts and junk tails
        b = bytearray(MESSAGE)
        for _ in range(rnd.randint(1, 4)):
            b[rnd.randrange(len(b))] = rnd.randrange(256)
        if rnd.random() < 0.3:
            b = b[: rnd.randrange(len(b))]
        if rnd.random() < 0.2:
            b += bytes(rnd.randrange(256) for _ in range(rnd.randint(1, 5)))
        values.append(bytes(b))
    rows = decode_envelopes(_frame(spark, values)).collect()
    assert len(rows) == len(values)
    for r in rows:
        assert (r.decode_error is None) == (r.record_id is not None)


def test_messages_of_a_batch_are_read_apart():
    # made-up messages: a character cut by the end of a value is no text, though the next value's bytes complete it
    text = lambda b: bytes([len(b) * 2]) + b
    item = text(b"utf8") + text(b"id") + text(b"int") + text(b"7") + b"\x01"
    head = MESSAGE[: MESSAGE.index(item)]
    fields = [head[:-1] + bytes([n * 2]) + item * n + b"\x00" if n else head[:-1] + b"\x00" for n in (3, 0, 1)]
    cut = text(b"1\xc3") + text(b"\xa9") + MESSAGE[4:]
    whole = text("é".encode()) + MESSAGE[2:]
    columns, errors = decode_batch(pa.array([fields[0], cut, None, fields[1], whole, fields[2]], pa.binary()))
    assert errors.to_pylist() == [None, "undecodable: invalid utf-8", "null_value", None, None, None]
    assert columns[0].to_pylist() == ["1", None, None, "1", "é", "1"]
    assert [None if f is None else len(f) for f in columns[-1].to_pylist()] == [3, None, None, 0, 1, 1]
