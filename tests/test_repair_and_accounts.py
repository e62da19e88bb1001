import json

from pyspark.sql import functions as F

from cellmirror.functions.envelope import ENVELOPE_TYPE, encode_envelope
from cellmirror.plans import snapshot as sn
from cellmirror.plans import topic


def _messages(spark):
    """Made-up messages: ``(partition, offset, record_id, record_type, db)``; one without a value."""
    rows = [
        (0, 1, "1", "insert", "crm"), (0, 2, "1", "insert", "crm"), (1, 1, "1", "insert", "crm"), (1, 2, "2", "delete", "crm"),
        (1, 3, "3", "heartbeat", None), (1, 4, "4", "update", None), (1, 5, "4", "update", "crm"), (2, 1, None, None, None),
    ]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, id string, type string, source string")
    values = {"record_id": F.col("id"), "record_type": F.col("type"), "db": F.col("source"), "table_name": F.lit("t")}
    columns = [
        values.get(f.name, F.array().cast(f.dataType) if f.name == "fields" else F.lit(None).cast(f.dataType) if f.nullable and f.name in ("isFirstInLogevent", "primary") else F.lit(""))
        .cast(f.dataType).alias(f.name)
        for f in ENVELOPE_TYPE.fields
    ]
    value = F.when(F.col("id").isNotNull(), encode_envelope(F.struct(*columns)))
    arrived = F.timestamp_seconds(F.col("kafka_offset"))
    out = df.select(F.lit("changes").alias("topic"), "kafka_partition", "kafka_offset", value.alias("value"), arrived.alias("broker_ts"))
    return out.union(out.where("kafka_offset = 1"))


def test_every_message_is_accounted_for(spark):
    found = {r.kafka_partition: tuple(r)[2:] for r in topic.account_for_messages(_messages(spark)).collect()}
    # rows, messages, quarantined, skipped, repeated, applied
    assert found == {0: (3, 2, 0, 0, 1, 1), 1: (6, 5, 1, 1, 1, 2), 2: (2, 1, 1, 0, 0, 0)}


def test_repair_compares_a_bounded_number_of_cells_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(sn, "CELLS_PER_TASK", 50)
    cells = spark.range(600).select(F.col("id").cast("string").cast("binary").alias("row_key"), F.lit("a").alias("qualifier"), F.lit(b"x").alias("value"))
    puts = sn.repair_mutations(cells.where("row_key > X'35'"), cells).where("op = 'put'")
    per_task = [r["count"] for r in puts.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == cells.where("row_key <= X'35'").count()
    assert len(per_task) > 8
