"""Jobs over the raw change topic: decoding, quarantine and consumer positions."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmirror.functions.envelope import ENVELOPE_COLUMNS, decode_envelopes, encode_envelope
from cellmirror.operators import changes as ch
from cellmirror.plans.replica import typed_replica
from cellmirror.session import work_dir
from cellmirror.sources.landing import Landing

TOPIC_POSITION = ["topic", "kafka_partition", "kafka_offset"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per topic position; a message landed twice is one identical row."""
    return messages.distinct()


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Every distinct message with its decoded envelope and ``decode_error``."""
    return decode_envelopes(distinct_messages(messages))


def quarantine_reason() -> F.Column:
    """Why a decoded message cannot be applied, or NULL if it can."""
    rt = F.col("record_type").isin(*ch.ROW_CHANGE_TYPES)
    return (
        F.when(F.col("decode_error") == "null_value", "null_value")
        .when(F.col("decode_error").isNotNull(), "undecodable")
        .when(rt & F.col("db").isNull(), "missing_db")
        .when(rt & F.col("table_name").isNull(), "missing_table")
        .when(rt & F.col("fields").isNull(), "missing_fields")
        # without a place in the commit order a change can't be applied
        .when(rt & ch.seq_of(F.col("record_id")).isNull(), "bad_record_id")
    )


def decode_to_tables(messages: DataFrame, path: str, reason: F.Column) -> tuple[DataFrame, DataFrame]:
    """Decode messages once and write them to ``path``; return ``(good records, bad messages)`` as read back.

    Messages with a ``reason`` are the bad ones.  They keep their raw bytes
    as ``value`` and lie in a partition of their own, the quarantine.
    """
    decoded = decode_envelopes(distinct_messages(messages), keep_value=True).withColumn("reason", reason)
    bad = F.col("reason").isNotNull()
    table = decoded.withColumn("value", F.when(bad, F.col("_raw"))).drop("_raw", "decode_error").withColumn("quarantined", bad)
    table.write.partitionBy("quarantined").parquet(path)
    written = messages.sparkSession.read.schema(table.schema).parquet(path)
    good = written.where("NOT quarantined").drop("value", "reason", "quarantined")
    return good, written.where("quarantined").select("topic", *ch.POSITION, "reason", "value")


def decode_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The change records of every message that decodes; the others are written to a quarantine with the reason."""
    path = f"{work_dir(spark, 'decoded')}/messages"
    good, _ = decode_to_tables(Landing(spark, folder).change_messages(), path, F.col("decode_error"))
    return good.select(*ch.POSITION, *ENVELOPE_COLUMNS)


def encode_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed change record as a headerless Avro message."""
    recs = ch.distinct_messages(Landing(spark, folder).change_records())
    return recs.select(*ch.POSITION, encode_envelope().alias("value"))


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot be applied, with the first reason that applies.

    They are written to a quarantine, raw bytes included, and the good
    messages to the table that later steps go on with.
    """
    path = f"{work_dir(spark, 'quarantine')}/messages"
    _, bad = decode_to_tables(Landing(spark, folder).change_messages(), path, quarantine_reason())
    return bad.select(*ch.POSITION, "reason")


def account_for_messages(messages: DataFrame) -> DataFrame:
    """What became of every message of a topic partition: quarantined, skipped, repeated or applied.

    Skipped messages are no row changes.  Of the row changes of a topic that
    share a record id, the first to arrive is applied; the others repeat it.
    """
    kind = F.when(quarantine_reason().isNotNull(), "quarantined").when(F.col("record_type").isin(*ch.ROW_CHANGE_TYPES), "change")
    decoded = decoded_messages(messages).select(*TOPIC_POSITION, "broker_ts", "record_id", F.coalesce(kind, F.lit("skipped")).alias("kind"))
    path = work_dir(messages.sparkSession, "accounted")
    decoded.write.parquet(path)  # read twice below, decoded once
    decoded = messages.sparkSession.read.parquet(path)

    place = ["topic", "kafka_partition"]
    count = lambda kind: F.count(F.when(F.col("kind") == kind, 1))
    kinds = decoded.groupBy(*place).agg(
        F.count("*").alias("n_messages"),
        count("quarantined").alias("n_quarantined"),
        count("skipped").alias("n_skipped"),
        count("change").alias("n_changes"),
    )
    first = F.min(F.struct("broker_ts", "kafka_partition", "kafka_offset"))["kafka_partition"].alias("kafka_partition")
    applied = decoded.where("kind = 'change'").groupBy("topic", "record_id").agg(first).groupBy(*place).agg(F.count("*").alias("n_applied"))
    rows = messages.groupBy(*place).agg(F.count("*").alias("n_rows"))
    out = rows.join(kinds, place).join(applied, place, "left").withColumn("n_applied", F.coalesce("n_applied", F.lit(0).cast("long")))
    repeated = (F.col("n_changes") - F.col("n_applied")).alias("n_repeated")
    return out.select(*place, "n_rows", "n_messages", "n_quarantined", "n_skipped", repeated, "n_applied")


def change_sync_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What a sync does with every message of the change topic, so that silent losses show."""
    return account_for_messages(Landing(spark, folder).change_messages())


def committed_offsets(commits: DataFrame, group_id: str | None = None) -> DataFrame:
    """Each group's committed offset per topic partition: its latest commit (ties: larger offset)."""
    c = commits if group_id is None else commits.where(F.col("group_id") == group_id)
    last = F.max(F.struct("commit_ts", "committed_offset"))
    return c.groupBy("group_id", "topic", "kafka_partition").agg(last["committed_offset"].alias("committed_offset"))


def starting_offsets_json(commits: DataFrame, group_id: str, partitions: DataFrame | None = None) -> str:
    """``startingOffsets`` for a Kafka source resuming a group from its commits.

    The source wants every partition listed.  ``partitions`` has the topics'
    ``topic, kafka_partition`` (repeats allowed); without it, they are those
    that any group has committed.  Where the group has no commit it starts
    at the latest offset (-1), as a new group does.  There is one entry per
    partition: metadata.
    """
    offsets, key = committed_offsets(commits, group_id), ["topic", "kafka_partition"]
    if partitions is None:
        partitions = commits.join(offsets.select("topic").distinct(), "topic", "left_semi")
    partitions = partitions.select(*key).distinct()
    per_topic: dict[str, dict[str, int]] = {}
    for r in partitions.join(offsets, key, "left").collect():
        offset = -1 if r.committed_offset is None else int(r.committed_offset)
        per_topic.setdefault(r.topic, {})[str(r.kafka_partition)] = offset
    return json.dumps(per_topic, sort_keys=True)


def resumed_messages(messages: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """The messages a group reads when it restarts from its committed offsets."""
    offsets = committed_offsets(commits, group_id).drop("group_id")
    joined = distinct_messages(messages).join(offsets, ["topic", "kafka_partition"])
    return joined.where(F.col("kafka_offset") >= F.col("committed_offset")).drop("committed_offset")


def resume_group(messages: DataFrame, commits: DataFrame, group_id: str, path: str) -> DataFrame:
    """Write the messages a group has yet to read, then its new commits; return the messages as written.

    ``path`` gets the tables ``messages`` and ``commits``.  The commits are
    computed from the written messages, so a stop in between repeats
    messages and loses none.
    """
    spark = messages.sparkSession
    decode_envelopes(resumed_messages(messages, commits, group_id)).write.parquet(f"{path}/messages")
    written = spark.read.parquet(f"{path}/messages")
    ends = written.groupBy("topic", "kafka_partition").agg((F.max("kafka_offset") + 1).alias("committed_offset"))
    ends.select(F.lit(group_id).alias("group_id"), "*", F.current_timestamp().alias("commit_ts")).write.parquet(f"{path}/commits")
    return written


def change_sync_resume(spark: SparkSession, folder: str, group_id: str = "replica-sync") -> DataFrame:
    """Messages a consumer group reads when it restarts from its committed offsets."""
    land = Landing(spark, folder)
    read = resume_group(land.change_messages(), land.consumer_commits(), group_id, work_dir(spark, "resumed"))
    return read.select(*ch.POSITION, "record_id", "record_type")


def group_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Every consumer group against every topic partition: its committed offset, if any, and the lag."""
    ends = messages.groupBy("topic", "kafka_partition").agg((F.max("kafka_offset") + 1).alias("end_offset"))
    groups = [r.group_id for r in commits.select("group_id").distinct().collect()]  # a handful of names
    grid = ends.withColumn("group_id", F.explode(F.array(*map(F.lit, groups)).cast("array<string>")))
    out = grid.join(committed_offsets(commits), ["group_id", "topic", "kafka_partition"], "left")
    lag = F.col("end_offset") - F.col("committed_offset")
    return out.select("group_id", "kafka_partition", "committed_offset", "end_offset", lag.alias("lag"))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each group's committed position trails the end of each partition."""
    land = Landing(spark, folder)
    return group_lag(land.change_messages(), land.consumer_commits())


def invoice_state(spark: SparkSession, folder: str) -> DataFrame:
    """billing.invoices as typed rows from the raw change topic alone."""
    land = Landing(spark, folder)
    dec = decoded_messages(land.change_messages()).where(F.col("decode_error").isNull())
    return typed_replica(None, dec, land.catalog_columns(), "billing", "invoices")
