"""Jobs that bring billing.invoices together with its source and with the accounts it belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmirror.functions import codec
from cellmirror.operators import cells as cl
from cellmirror.operators.fold import PUT
from cellmirror.operators.keyed import row_state
from cellmirror.operators.reads import row_changes, running_states, with_covering_read
from cellmirror.plans.replica import table_changes
from cellmirror.plans.snapshot import snapshot_events
from cellmirror.plans.topic import decoded_messages, invoice_state
from cellmirror.sources.catalog import TableSpec, table_spec
from cellmirror.sources.keyed_store import KeyedStore, new_load
from cellmirror.sources.landing import Landing

SNAPSHOT = "snapshot"


def write_range_reads(store: KeyedStore, rows: DataFrame, reads: DataFrame, spec: TableSpec) -> None:
    """Write what range reads of a changing table found, each row at the stream position before its read.

    The target may already hold changes, and others may arrive later:
    :func:`state_after_reads` puts them in order.
    """
    events = snapshot_events(rows, spec)
    placed = with_covering_read(events, codec.bytes_to_long(F.col("row_key")), reads, ["before_record_id"])
    placed = placed.withColumn("seq", F.coalesce("before_record_id", "seq")).drop("before_record_id")
    store.write_target(spec.db, spec.table, placed, new_load(SNAPSHOT))


def state_after_reads(store: KeyedStore, reads: DataFrame, spec: TableSpec) -> DataFrame:
    """The typed rows of a target that range reads and changes were written to, in any order.

    A read replaces all that was known of its ids up to the position before
    it, so older changes of these ids don't count and a row that it didn't
    find is gone.
    """
    events = store.events(spec.db, spec.table)
    placed = with_covering_read(events, codec.bytes_to_long(F.col("row_key")), reads, ["before_record_id"])
    newer = F.col("before_record_id").isNull() | (F.col("version.seq") > F.col("before_record_id"))
    kept = placed.where(newer | F.col("version.set_by").startswith(f"{SNAPSHOT}-"))
    live = row_state(kept.select(events.columns), "version").where(F.col("kind") == PUT)
    return cl.decode_cells(live, {c.name: c.spark_type for c in spec.columns}).drop("row_key")


def _invoice_changes(land: Landing) -> DataFrame:
    decoded = decoded_messages(land.change_messages()).where("decode_error IS NULL")
    return table_changes(decoded, "billing", "invoices")


def check_live_replica(found: DataFrame, reads: DataFrame, records: DataFrame, spec: TableSpec) -> DataFrame:
    """Ids whose row in a range read matches no state that the change stream gives it during the read.

    A read saw each row somewhere between the positions before and after it,
    so every state in between is allowed.  Returns the key column, ``read_no``
    and ``problem``: ``only_source``, ``only_replica`` or ``different``.
    """
    key = spec.row_key_columns[0]
    names = [c.name for c in spec.columns if c.name != key]
    positions = ["read_no", "before_record_id", "after_record_id"]
    changes = with_covering_read(row_changes(records, spec), F.col("_key"), reads, positions)
    changes = changes.where("_seq <= after_record_id").withColumn("_early", F.col("_seq") <= F.col("before_record_id"))
    states = running_states(changes, names, ["_seq"])
    # of the states before the read, the last one counts
    last = states.where("_early").groupBy("_key").agg(F.max("_seq").alias("_seq"))
    states = states.where("NOT _early").unionByName(states.where("_early").join(last, ["_key", "_seq"], "left_semi"))
    text = {c.name for c in spec.columns if c.spark_type.simpleString() == "string"}
    plain = lambda name, value: (F.coalesce(value, F.lit("")) if name in text else value).alias(name)
    state = F.struct(*(plain(n, F.col("_state")[n]["value"]) for n in names))
    rows = found.select(F.col(key).alias("_key"), F.struct(*(plain(n, F.col(n)) for n in names)).alias("_found"))
    rows = with_covering_read(rows, F.col("_key"), reads, ["read_no"]).withColumnRenamed("read_no", "_read_no")
    both = states.select("_key", "read_no", "_early", "_alive", state.alias("_state")).join(rows, "_key", "full_outer")
    some = lambda condition: F.coalesce(F.max(condition), F.lit(False))
    seen = both.groupBy("_key").agg(
        F.coalesce(F.max("read_no"), F.max("_read_no")).alias("read_no"),
        some(F.col("_found").isNotNull()).alias("found"),
        some(F.col("_alive")).alias("alive"),
        # without an earlier change there was no row when the read began
        (~some(F.col("_early")) | some(~F.col("_alive"))).alias("absent"),
        some(F.col("_alive") & F.col("_state").eqNullSafe(F.col("_found"))).alias("equal"),
    )
    problem = F.when(F.col("found") & ~F.col("alive"), "only_source").when(F.col("found") & ~F.col("equal"), "different")
    problem = problem.when(~F.col("found") & ~F.col("absent"), "only_replica")
    return seen.select(F.col("_key").alias(key), "read_no", problem.alias("problem")).where("problem IS NOT NULL AND read_no IS NOT NULL")


def live_replica_check(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices for which the change topic missed something, found by reading the source while changes go on."""
    land = Landing(spark, folder)
    spec = table_spec(land.catalog_columns(), "billing", "invoices")
    return check_live_replica(land.source_table("billing", "invoices"), land.table("invoice_reads"), _invoice_changes(land), spec)


def state_at(probes: DataFrame, id_: str, at: str, snapshot: DataFrame, records: DataFrame, spec: TableSpec, names: list[str]) -> DataFrame:
    """Add to each of ``probes`` the columns ``names`` of the row ``id_`` of another table as it stood at the time ``at``.

    The row comes from a ``snapshot`` older than all changes and the changes
    committed by then.  ``found`` says if there was one; if not, or if ``id_``
    or ``at`` is NULL, the columns are NULL.
    """
    key, probe = spec.row_key_columns[0], F.struct(*probes.columns).alias("_probe")
    known = F.col(id_).isNotNull() & F.col(at).isNotNull()
    asked = probes.where(known).select(F.col(id_).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_asks"), probe)
    line = row_changes(records, spec).where("_at IS NOT NULL").withColumn("_asks", F.lit(0)).unionByName(asked, allowMissingColumns=True)
    states = running_states(line, names, ["_at", "_asks"]).where("_asks = 1")
    base = snapshot.select(F.col(key).alias("_key"), F.struct(*names).alias("_base"))
    states = states.join(base, "_key", "left")
    kept = F.col("_base").isNotNull() & ~F.col("_removed")
    value = lambda n: F.when(F.col("_state")[n].isNotNull(), F.col("_state")[n]["value"]).when(kept, F.col("_base")[n])
    out = states.select("_probe.*", (F.col("_alive") | kept).alias("found"), *(value(n).alias(n) for n in names))
    return out.unionByName(probes.where(~known).withColumn("found", F.lit(False)), allowMissingColumns=True)


def invoice_accounts_at_issue(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoice with its account as it stood when the invoice was issued."""
    land = Landing(spark, folder)
    spec = table_spec(land.catalog_columns(), "crm", "accounts")
    names = ["display_name", "tier", "credit_limit", "is_active"]
    changes = table_changes(land.change_records(), "crm", "accounts")
    invoices = invoice_state(spark, folder)
    found = state_at(invoices, "account_id", "issued_at", land.source_table("crm", "accounts"), changes, spec, names)
    return found.withColumnRenamed("found", "account_found")
