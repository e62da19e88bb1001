"""Jobs over the landed change feed: mutations, state, history and feed health.

Every job reads the feed (``change_records``: decoded envelopes with their
topic position) and, where it says so, the source catalog.  Record-level
work is narrow; grouping is by target row or table, always after partial
aggregation.
"""

from __future__ import annotations

import uuid
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmirror.functions import codec
from cellmirror.functions.sqltypes import parse_text_value
from cellmirror.operators import changes as ch
from cellmirror.operators import ordered
from cellmirror.operators.fold import DELETE_ROW, PUT, resolve_events
from cellmirror.operators.typed import retyped_cell
from cellmirror.session import work_dir
from cellmirror.sources.catalog import table_spec
from cellmirror.sources.keyed_store import fresh_store, new_load
from cellmirror.sources.landing import Landing

TARGET_ROW = ["namespace", "table_name", "row_key"]


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return Landing(spark, folder).change_records()


def row_changes(records: DataFrame) -> DataFrame:
    """Row changes (exact record types) with fields present, one per message."""
    rows = ch.filter_change_types(records).where(F.col("fields").isNotNull())
    return ch.distinct_messages(rows)


def mutations(records: DataFrame, image: int = 0) -> DataFrame:
    """Record-level mutations of complete row changes, one per message."""
    good, _ = ch.to_mutations(ch.distinct_messages(records), image)
    return good


def all_mutations(records: DataFrame, image: int = 0) -> DataFrame:
    """Record-level mutations, copies landed twice included.

    For jobs that are idempotent or count distinct record ids themselves,
    this skips the full-row de-duplication shuffle.
    """
    good, _ = ch.to_mutations(records, image)
    return good


def state_events(records: DataFrame) -> DataFrame:
    """Fold events of every target; key changes delete the old key."""
    return ch.fold_events(records, 0)


def apply_changes_to(records: DataFrame) -> DataFrame:
    """Live cells of every target after all row changes in ``records``."""
    state = resolve_events(state_events(records), TARGET_ROW)
    return state.where(F.col("kind") == PUT).select(*TARGET_ROW, "qualifier", "value")


def compact(events: DataFrame) -> DataFrame:
    """Compacted state: live cells with the seq that set them, plus row tombstones."""
    state = resolve_events(events, TARGET_ROW)
    return state.where(F.col("kind").isin(PUT, DELETE_ROW)).select(*TARGET_ROW, "qualifier", "value", "seq")


def compacted_as_events(saved: DataFrame) -> DataFrame:
    """Events equivalent to a compacted state: tombstones are row deletes."""
    tomb = F.col("qualifier").isNull()
    kind = F.when(tomb, F.lit(DELETE_ROW)).otherwise(F.lit(PUT))
    pos = F.when(tomb, F.lit(ch.MARKER_POS)).otherwise(F.lit(0))
    return saved.select(*TARGET_ROW, "qualifier", "value", kind.alias("kind"), "seq", pos.alias("pos"))


# --------------------------------------------------------------------------
# record-level jobs


def filter_change_types(spark: SparkSession, folder: str) -> DataFrame:
    """Row changes only: record types insert, update and delete, matched exactly."""
    return ch.filter_change_types(_records(spark, folder)).select(*ch.POSITION, "record_id", "record_type")


def filter_change_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Changes to the accounts table, whatever the database and letter case."""
    return ch.filter_change_tables(_records(spark, folder), ["accounts"]).select(*ch.POSITION, "db", "table_name")


def update_image(spark: SparkSession, folder: str) -> DataFrame:
    """Both row images of every row change."""
    rows = row_changes(_records(spark, folder))
    images = F.array(
        *[
            F.struct(F.lit(i).alias("image"), ch.image_fields(F.col("fields"), F.col("record_type"), i).alias("fields"))
            for i in (0, 1)
        ]
    )
    return rows.select(*ch.POSITION, F.inline(images))


def change_row_key(spark: SparkSession, folder: str) -> DataFrame:
    """Row key of every row change, from its key fields or all fields."""
    rows = row_changes(_records(spark, folder))
    image = ch.image_fields(F.col("fields"), F.col("record_type"), 0)
    return rows.select(*ch.POSITION, "record_id", ch.change_row_key(image, F.col("primary")).alias("row_key"))


def changes_to_mutations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per message and named cell: the flattened mutation.

    Row changes without a database, table or field list are written to a
    quarantine table with the reason.
    """
    good, bad = ch.to_mutations(ch.distinct_messages(_records(spark, folder)))
    bad.write.parquet(f"{work_dir(spark, 'quarantine')}/records")
    cells = ch.explode_cells(good)
    return cells.select(*ch.POSITION, "record_id", "db", "table_name", "op", "row_key", "qualifier", "value")


def route_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Split a mixed batch by target and operation: write each target's mutations, count each group.

    The batch is computed once and kept while each target's part is written.
    """
    m = all_mutations(_records(spark, folder))
    targets = [(r.namespace, r.target) for r in m.select("namespace", "target").distinct().collect()]
    store = fresh_store(spark, "routed")
    store.provision(targets)
    store.write(ch.mutation_events(m).withColumn("family", F.lit("properties")), new_load("batch"))
    groups = m.groupBy("namespace", F.col("target").alias("table_name"), "op")
    return groups.agg(F.count_distinct("kafka_partition", "kafka_offset").alias("n_changes"))


def key_change_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Updates whose old image has a different row key than the new one."""
    m = all_mutations(_records(spark, folder)).where(
        (F.col("op") == "update") & (F.col("old_key") != F.col("row_key"))
    )
    return m.select(
        "record_id", "namespace", F.col("target").alias("table_name"), "old_key", F.col("row_key").alias("new_key")
    ).distinct()


def dedupe_redelivered_changes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record id: where it first arrived and how many copies landed."""
    recs = _records(spark, folder)
    first = F.min(F.struct("broker_ts", "kafka_partition", "kafka_offset"))
    out = recs.groupBy("record_id").agg(first.alias("first"), F.count(F.lit(1)).alias("n_copies"))
    return out.select("record_id", "first.kafka_partition", "first.kafka_offset", "n_copies")


def validate_change_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose envelope breaks the feed's shape rules, with the rules broken."""
    recs = ch.distinct_messages(_records(spark, folder))
    rt = F.col("record_type")
    names = F.transform("fields", lambda f: F.lower(f["fieldname"]))
    most = F.aggregate(
        F.array_distinct(names),
        F.lit(0),
        lambda acc, n: F.greatest(acc, F.size(F.filter(names, lambda m: m == n))),
    )
    checks = [
        ("type_case", F.lower(rt).isin(*ch.ROW_CHANGE_TYPES) & ~rt.isin(*ch.ROW_CHANGE_TYPES)),
        ("null_db", F.col("db").isNull()),
        ("null_table", F.col("table_name").isNull()),
        ("null_fields", F.col("fields").isNull()),
        ("blank_primary", F.col("primary").isNotNull() & ~ch.has_named_key(F.col("primary"))),
        (
            "no_key_field",
            ch.has_named_key(F.col("primary"))
            & F.col("fields").isNotNull()
            & ~F.exists("fields", lambda f: F.coalesce(f["isPrimary"], F.lit(False))),
        ),
        ("repeated_field", most > F.when(rt == "update", 2).otherwise(1)),
        ("odd_update", (rt == "update") & (F.size("fields") % 2 == 1)),
    ]
    issues = F.array_sort(
        F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())
    )
    return recs.select(*ch.POSITION, "record_id", issues.alias("issues")).where(F.size("issues") > 0)


def change_values_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every field value of every record as readable text, by its declared encoding."""
    recs = ch.distinct_messages(_records(spark, folder)).where(F.col("fields").isNotNull())
    exploded = recs.select(*ch.POSITION, "record_id", F.posexplode("fields").alias("pos", "f"))
    utf8 = F.lower(F.col("f.encoding")).isin("utf8", "utf8mb4")
    text = F.when(utf8, codec.bytes_to_text(F.col("f.value"))).otherwise(F.lower(F.hex(F.col("f.value"))))
    return exploded.select(
        *ch.POSITION,
        F.col("pos").cast("int").alias("pos"),
        "record_id",
        F.col("f.fieldname").alias("fieldname"),
        F.col("f.encoding").alias("encoding"),
        text.alias("text"),
    )


# --------------------------------------------------------------------------
# state of the targets


def apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every target's live cells after all landed row changes, in commit order."""
    return apply_changes_to(_records(spark, folder))


AS_OF_SECONDS = 1773532800  # 2026-03-15 00:00:00 UTC


def replica_state_as_of(spark: SparkSession, folder: str, as_of: int = AS_OF_SECONDS) -> DataFrame:
    """Every target's state as it stood at commit time ``as_of`` (epoch seconds)."""
    recs = _records(spark, folder).where(F.col("timestamp").try_cast("long") <= as_of)
    return apply_changes_to(recs)


WINDOW_START, WINDOW_END = 1773100800, 1773187200  # 2026-03-10, UTC


def changed_keys_between(spark: SparkSession, folder: str, start: int = WINDOW_START, end: int = WINDOW_END) -> DataFrame:
    """Rows of every target with a mutation committed in ``[start, end)``."""
    secs = F.col("timestamp").try_cast("long")
    recs = _records(spark, folder).where((secs >= start) & (secs < end))
    good, _ = ch.to_mutations(recs, 0)
    touched = F.array(
        F.struct(F.col("row_key").alias("key"), F.col("op").alias("op")),
        F.when(
            (F.col("op") == "update") & (F.col("old_key") != F.col("row_key")),
            F.struct(F.col("old_key").alias("key"), F.lit("delete").alias("op")),
        ),
    )
    keys = good.where(F.col("seq").isNotNull()).select(
        "namespace", F.col("target").alias("table_name"), "record_id", "seq",
        F.inline(F.filter(touched, lambda t: t.isNotNull())),
    )
    last = F.max(F.struct("seq", "op", "record_id"))
    out = keys.groupBy("namespace", "table_name", F.col("key").alias("row_key")).agg(
        F.count_distinct("record_id").alias("n_changes"), last.alias("last")
    )
    return out.select(*TARGET_ROW, "n_changes", F.col("last.op").alias("last_op"), F.col("last.record_id").alias("last_record_id"))


def compact_mutation_log(spark: SparkSession, folder: str) -> DataFrame:
    """The mutation history compacted to live cells and delete tombstones, with seqs."""
    return compact(state_events(_records(spark, folder)))


SPLIT_TS = "2026-03-15 00:00:00"


def _place_buckets(state: DataFrame, table: str, path: str) -> None:
    """Write a compacted state by the buckets of its rows and make these files the table's partitions."""
    spark, folder = state.sparkSession, f"{path}/buckets-{uuid.uuid4().hex[:12]}"
    state.repartition("bucket").sortWithinPartitions("bucket", *TARGET_ROW).write.partitionBy("bucket").parquet(folder)
    for row in spark.read.parquet(folder).select("bucket").distinct().collect():  # as many as the table has buckets
        part, where = f"PARTITION (bucket = {row.bucket})", f"'{folder}/bucket={row.bucket}'"
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {part} LOCATION {where}")
        spark.sql(f"ALTER TABLE {table} {part} SET LOCATION {where}")
    spark.catalog.refreshTable(table)


def _with_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64(*TARGET_ROW), F.lit(buckets)).cast("int"))


def save_state(state: DataFrame, table: str, path: str, buckets: int = 64) -> None:
    """Save a compacted state as a Spark table of ``buckets`` partitions, by a hash of the row key, with its files under ``path``."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in state.schema)
    state.sparkSession.sql(f"CREATE TABLE {table} ({columns}, bucket int) USING parquet PARTITIONED BY (bucket) LOCATION '{path}/table'")
    _place_buckets(_with_bucket(state, buckets), table, path)


def merge_into_state(events: DataFrame, table: str, path: str, buckets: int = 64) -> None:
    """Fold later events into a saved state; only buckets that they touch are read and written anew.

    Merging the same events again changes nothing.
    """
    saved = events.sparkSession.table(table)
    touched = [r.bucket for r in _with_bucket(events, buckets).select("bucket").distinct().collect()]
    old = saved.where(F.col("bucket").isin(touched)).drop("bucket")
    merged = compact(compacted_as_events(old).unionByName(events))
    _place_buckets(_with_bucket(merged, buckets), table, path)


def incremental_state_merge(spark: SparkSession, folder: str, split_ts: str = SPLIT_TS) -> DataFrame:
    """Merge a later batch of changes into a saved compacted state.

    Batch 1 (landed before ``split_ts``) is compacted and saved as a table;
    batch 2 (the rest, late commits included) is folded into the parts of the
    table that it touches.
    """
    recs = _records(spark, folder)
    cut = codec.text_to_utc_timestamp(F.lit(split_ts))
    path, table = work_dir(spark, "state"), f"state_{uuid.uuid4().hex[:12]}"
    save_state(compact(state_events(recs.where(F.col("broker_ts") < cut))), table, path)
    merge_into_state(state_events(recs.where(~(F.col("broker_ts") < cut))), table, path)
    return spark.table(table).where(F.col("qualifier").isNotNull()).select(*TARGET_ROW, "qualifier", "value")


# --------------------------------------------------------------------------
# history of rows


def _account_mutations(records: DataFrame) -> DataFrame:
    m = all_mutations(records).where((F.col("namespace") == "crm") & (F.col("target") == "accounts"))
    return m.select("record_id", "seq", "op", "row_key", "cells", "committed_at").distinct()


def row_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every change to each crm.accounts row, numbered in commit order."""
    m = _account_mutations(_records(spark, folder)).where(F.col("seq").isNotNull())
    ranked = ordered.running(m, ["row_key"], ["seq"], {"version_no": ("count", F.lit(1))})
    return ranked.select(
        "row_key",
        "record_id",
        "op",
        F.col("version_no").cast("int").alias("version_no"),
        F.size(F.array_distinct(F.transform("cells", lambda c: c["qualifier"]))).cast("int").alias("n_cells"),
        "committed_at",
    )


def change_history_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Validity intervals of each crm.accounts row's balance.

    The balance after a mutation is the row's state as the fold would give
    it: the newest balance put after the row's last delete, where deletes
    include key-changing updates that moved this key away.
    """
    recs = _records(spark, folder)
    m = _account_mutations(recs).where(F.col("seq").isNotNull())
    moved = (
        all_mutations(recs)
        .where((F.col("namespace") == "crm") & (F.col("target") == "accounts") & (F.col("op") == "update"))
        .where(F.col("old_key") != F.col("row_key"))
        .select(F.col("old_key").alias("row_key"), "seq")
        .where(F.col("seq").isNotNull())
        .distinct()
    )
    balance = F.filter("cells", lambda c: c["qualifier"] == "balance")
    real = m.select(
        "row_key",
        "seq",
        "record_id",
        "op",
        "committed_at",
        F.when(
            F.col("op").isin(*ch.PUT_TYPES) & (F.size(balance) > 0),
            F.struct(F.col("seq").alias("seq"), F.try_element_at(balance, F.lit(-1))["value"].alias("v")),
        ).alias("_bal"),
        F.when(F.col("op") == "delete", F.col("seq")).alias("_del"),
        F.lit(True).alias("_real"),
    )
    marks = moved.select(
        "row_key",
        "seq",
        F.lit(None).cast("string").alias("record_id"),
        F.lit("delete").alias("op"),
        F.lit(None).cast("timestamp").alias("committed_at"),
        F.lit(None).cast(real.schema["_bal"].dataType).alias("_bal"),
        F.col("seq").alias("_del"),
        F.lit(False).alias("_real"),
    )
    # a key-change delete and a put of the same row at one seq: the delete sorts first
    state = ordered.running(
        real.unionByName(marks).withColumn("_rank", F.col("_real").cast("int")),
        ["row_key"],
        ["seq", "_rank"],
        {"_last_bal": ("max", F.col("_bal")), "_last_del": ("max", F.col("_del"))},
    ).where("_real")
    nexts = ordered.running(state, ["row_key"], ["seq"], {"_next": ("next", F.col("committed_at"))})
    value = F.when(
        F.col("_last_bal").isNotNull() & (F.col("_last_del").isNull() | (F.col("_last_bal.seq") > F.col("_last_del"))),
        F.col("_last_bal.v"),
    )
    return nexts.where(F.col("op").isin(*ch.PUT_TYPES)).select(
        "row_key",
        "record_id",
        F.col("committed_at").alias("valid_from"),
        F.col("_next").alias("valid_to"),
        value.alias("balance"),
    )


def rename_chains(edges: DataFrame, root: str) -> DataFrame:
    """Follow key-changing edges from every old key to where the row ended up.

    ``edges`` has ``namespace, table_name, key, to, seq, record_id``; a table
    has one edge per ``seq``.  A running minimum over each key's edges links
    every edge to the next one out of the key it leads to, without pairing a
    busy key's edges.  Every round then doubles how far each edge sees, so
    the rounds grow with the logarithm of the longest chain.
    """
    spark, table = edges.sparkSession, ["namespace", "table_name"]
    edges = edges.distinct()
    sides = F.array(F.struct(F.col("key").alias("at"), F.lit(True).alias("leaves")), F.struct(F.col("to").alias("at"), F.lit(False).alias("leaves")))
    # from the last edge back, the latest one seen that leaves a key is the next one for those that reach it
    ends = edges.select(*table, "seq", (-F.col("seq")).alias("back"), F.inline(sides))
    ends = ordered.running(ends, [*table, "at"], ["back", "leaves"], {"next": ("max", F.when(F.col("leaves"), F.col("back")))})
    nexts = ends.where(~F.col("leaves")).select(*table, "seq", (-F.col("next")).alias("next"))
    reached = edges.join(nexts, [*table, "seq"]).select(*table, "seq", "next", "to", "record_id", F.lit(1).alias("hops"))
    for step in count():
        reached.write.parquet(f"{root}/reached-{step}")
        reached = spark.read.parquet(f"{root}/reached-{step}")
        if reached.where("next IS NOT NULL").isEmpty():
            break
        ahead = reached.select(
            *table, F.col("seq").alias("next"), F.struct("next", "to", "record_id", "hops").alias("ahead")
        )
        joined = reached.join(ahead, [*table, "next"], "left")
        reached = joined.select(
            *table, "seq", "ahead.next", F.coalesce("ahead.to", "to").alias("to"),
            F.coalesce("ahead.record_id", "record_id").alias("record_id"),
            (F.col("hops") + F.coalesce("ahead.hops", F.lit(0))).alias("hops"),
        )
    first = edges.groupBy(*table, F.col("key").alias("start_key")).agg(F.min("seq").alias("seq"))
    return first.join(reached, [*table, "seq"]).select(
        *table, "start_key", F.col("to").alias("final_key"), "hops", F.col("record_id").alias("last_record_id")
    )


def key_rename_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Where each row renamed by key-changing updates ended up."""
    edges = key_change_updates(spark, folder).select(
        "namespace", "table_name", F.col("old_key").alias("key"), F.col("new_key").alias("to"),
        ch.seq_of(F.col("record_id")).alias("seq"), "record_id",
    ).where(F.col("seq").isNotNull())
    root = work_dir(spark, "rename_chains")
    edges.write.parquet(f"{root}/edges")
    return rename_chains(spark.read.parquet(f"{root}/edges"), root)


# --------------------------------------------------------------------------
# feed health


def _lag_seconds() -> F.Column:
    return F.col("broker_ts").cast("double") - F.col("timestamp").try_cast("long").cast("double")


def late_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: messages that arrived after a later commit, and the worst delay."""
    recs = _records(spark, folder).select(
        *ch.POSITION, ch.seq_of(F.col("record_id")).alias("seq"), _lag_seconds().alias("lag_s")
    ).distinct()
    scanned = ordered.running(recs, ["kafka_partition"], ["kafka_offset"], {"_before": ("max_before", F.col("seq"))})
    late = F.col("_before").isNotNull() & (F.col("_before") > F.col("seq"))
    return scanned.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.max("lag_s").alias("max_lag_s"),
    )


def replication_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 95th and 99th percentile delay from commit to the topic, per target table."""
    recs = (
        _records(spark, folder)
        .where(F.col("db").isNotNull() & F.col("table_name").isNotNull())
        .select(*ch.POSITION, F.lower("db").alias("namespace"), F.lower("table_name").alias("table_name"), _lag_seconds().alias("lag_s"))
        .distinct()
    )
    q = F.percentile_approx("lag_s", [0.5, 0.95, 0.99], 10000)
    out = recs.groupBy("namespace", "table_name").agg(F.count(F.lit(1)).alias("n_messages"), q.alias("q"))
    return out.select("namespace", "table_name", "n_messages", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50_s", "p95_s", "p99_s"])])


def hot_key_report(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The row keys that receive the most mutations."""
    m = all_mutations(_records(spark, folder)).select("record_id", "namespace", "target", "row_key").distinct()
    counts = m.groupBy("namespace", F.col("target").alias("table_name"), "row_key").agg(F.count(F.lit(1)).alias("n_changes"))
    total = m.count()
    ranked = counts.orderBy(F.desc("n_changes"), "namespace", "table_name", "row_key").limit(top)
    w = Window.orderBy(F.desc("n_changes"), "namespace", "table_name", "row_key")
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        *TARGET_ROW,
        "n_changes",
        (F.col("n_changes") / F.lit(max(total, 1))).alias("share"),
    )


def distinct_changed_keys_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Per target table: changes, and an estimate of the distinct rows they touched."""
    m = all_mutations(_records(spark, folder)).withColumn("table_name", F.col("target"))
    target = ["namespace", "table_name"]
    # apart from each other: in one aggregation, every record id would carry an estimator's registers
    n_changes = m.groupBy(*target).agg(F.count_distinct("record_id").alias("n_changes"))
    return n_changes.join(m.groupBy(*target).agg(F.approx_count_distinct("row_key", 0.01).cast("double").alias("est_keys")), target)


def heartbeat_gaps(spark: SparkSession, folder: str, factor: int = 3) -> DataFrame:
    """Periods when a source instance sent no heartbeat for over ``factor`` times its median gap."""
    hb = _records(spark, folder).where(F.col("record_type") == "heartbeat")
    times = hb.select("instance", F.col("timestamp").try_cast("long").alias("t")).where(F.col("t").isNotNull()).distinct()
    scanned = ordered.running(times, ["instance"], ["t"], {"_next": ("next", F.col("t"))})
    gaps = scanned.where(F.col("_next").isNotNull()).select(
        "instance", F.col("t").alias("start"), F.col("_next").alias("end"), (F.col("_next") - F.col("t")).alias("gap_s")
    )
    medians = gaps.groupBy("instance").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap_s)").alias("m"))
    out = gaps.join(medians, "instance").where(F.col("gap_s") > F.col("m") * factor)
    return out.select(
        "instance",
        F.timestamp_seconds("start").alias("gap_start"),
        F.timestamp_seconds("end").alias("gap_end"),
        F.col("gap_s").cast("long").alias("gap_s"),
    )


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Change fields whose column the catalog lacks or lists with another type."""
    land = Landing(spark, folder)
    recs = ch.filter_change_types(land.change_records())
    recs = recs.where(ch.complete(recs))
    fields = recs.select(
        F.lower("db").alias("namespace"),
        F.lower("table_name").alias("table_name"),
        "record_id",
        ch.commit_time(F.col("timestamp")).alias("committed_at"),
        F.explode("fields").alias("f"),
    ).select(
        "namespace", "table_name", "record_id", "committed_at",
        F.lower(F.col("f.fieldname")).alias("column_name"), F.lower(F.col("f.type")).alias("type"),
    )
    catalog = land.catalog_columns().select(
        F.lower("table_schema").alias("namespace"),
        F.lower("table_name").alias("table_name"),
        F.lower("column_name").alias("column_name"),
        F.lower("data_type").alias("data_type"),
    )
    known_tables = catalog.select("namespace", "table_name").distinct().withColumn("_known", F.lit(True))
    # the catalog has one row per source column: small by nature
    joined = fields.join(known_tables, ["namespace", "table_name"], "left").join(
        catalog, ["namespace", "table_name", "column_name"], "left"
    )
    issue = (
        F.when(F.col("_known").isNull(), "unknown_table")
        .when(F.col("data_type").isNull(), "unknown_column")
        .when(F.col("type").isNull() | (F.col("type") != F.col("data_type")), "type_mismatch")
    )
    flagged = joined.withColumn("issue", issue).where(F.col("issue").isNotNull())
    return flagged.groupBy("namespace", "table_name", "column_name", "issue").agg(
        F.count_distinct("record_id").alias("n_records"), F.min("committed_at").alias("first_seen")
    )


def retype_change_cells(spark: SparkSession, folder: str) -> DataFrame:
    """crm.accounts change cells re-encoded in the snapshot's typed byte layout.

    Cells of catalogued columns are parsed from text by the column's type
    and encoded as a snapshot would store them (``typed`` true); cells of
    unknown columns and values that do not parse keep their raw bytes.
    """
    land = Landing(spark, folder)
    spec = table_spec(land.catalog_columns(), "crm", "accounts")
    m = mutations(land.change_records()).where((F.col("namespace") == "crm") & (F.col("target") == "accounts"))
    key_cells = F.filter("cells", lambda c: c["qualifier"] == "account_id")
    account_id = parse_text_value(F.try_element_at(key_cells, F.lit(-1))["value"], "bigint")
    cells = ch.explode_cells(m.withColumn("row_key", codec.long_bytes(account_id)))
    value, typed = retyped_cell(F.col("qualifier"), F.col("value"), spec)
    return cells.select(*ch.POSITION, "row_key", "qualifier", value.alias("value"), typed.alias("typed"))


def provision_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Create the keyed targets the change feed needs; existing ones are left as they are."""
    recs = ch.filter_change_types(_records(spark, folder)).where(
        F.col("db").isNotNull() & F.col("table_name").isNotNull()
    )
    needed = recs.select(F.lower("db").alias("namespace"), F.lower("table_name").alias("table_name")).distinct()
    wanted = [(r.namespace, r.table_name) for r in needed.collect()]
    store = fresh_store(spark, "targets")
    store.provision(wanted)
    store.provision(wanted)
    return store.targets().join(needed, ["namespace", "table_name"], "left_semi")


def compaction_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Per target: fold events in the feed against the rows a compacted state keeps.

    ``n_events`` counts every put and delete marker the feed produces,
    ``n_kept`` the rows of the compacted state (live cells plus row
    tombstones), of which ``n_tombstones`` are tombstones.  ``kept_ratio``
    tells how much of the history a compaction would remove; it guides
    how often to compact a target.
    """
    events = state_events(_records(spark, folder))
    produced = events.groupBy("namespace", "table_name").agg(F.count(F.lit(1)).alias("n_events"))
    kept = compact(events).groupBy("namespace", "table_name").agg(
        F.count(F.lit(1)).alias("n_kept"), F.count(F.when(F.col("qualifier").isNull(), 1)).alias("n_tombstones")
    )
    out = produced.join(kept, ["namespace", "table_name"], "left").fillna(0, ["n_kept", "n_tombstones"])
    return out.withColumn("kept_ratio", F.col("n_kept") / F.col("n_events"))
