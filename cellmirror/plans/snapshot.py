"""Snapshot jobs: copy source tables into keyed targets and check the copy.

A snapshot reads each selected source table, turns every row into a byte
row key plus one cell per column, and writes the cells to the table's
target as one load.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmirror.functions import codec
from cellmirror.operators import cells as cl
from cellmirror.operators import keyed as kd
from cellmirror.operators.fold import DELETE_ROW, PUT
from cellmirror.session import work_dir
from cellmirror.sources import catalog as cat
from cellmirror.sources import jdbc
from cellmirror.sources.keyed_store import KeyedStore, fresh_store, new_load
from cellmirror.sources.landing import Landing

# source tables whose rows are landed as <db>_<table>.parquet
LANDED_SOURCES = (("crm", "accounts"), ("crm", "contacts"), ("crm", "audit_trail"))
FIRST_LOAD_SEQ = -1
# source cells that a task compares with those of a target
CELLS_PER_TASK = 250_000

SourceReader = Callable[[cat.TableSpec], "DataFrame | None"]


def selected_specs(tables: DataFrame, columns: DataFrame) -> list[cat.TableSpec]:
    """Specs of the tables a snapshot copies, keys from the catalog in ordinal order."""
    selected = [(r.table_schema, r.table_name) for r in cat.catalog_tables(tables).collect()]
    key_rows = cat.catalog_primary_keys(columns).collect()
    keys: dict[tuple[str, str], list] = {}
    for r in key_rows:
        keys.setdefault((r.table_schema, r.table_name), []).append((r.ordinal_position, r.column_name))
    all_specs = cat.table_specs(columns, selected)
    out = []
    for db, t in selected:
        base = all_specs.get((db.lower(), t.lower()))
        cols = base.columns if base else ()
        ks = tuple(n for _, n in sorted(keys.get((db, t), [])))
        out.append(cat.TableSpec(db, t, cols, ks))
    return out


def snapshot_events(df: DataFrame, spec: cat.TableSpec, seq: int = FIRST_LOAD_SEQ) -> DataFrame:
    """Put events of one table's snapshot, ready for :meth:`KeyedStore.write`."""
    cells = cl.snapshot_cells(df, spec)
    return cells.select(
        F.lit(spec.db.lower()).alias("namespace"),
        F.lit(spec.table.lower()).alias("table_name"),
        "row_key",
        "family",
        "qualifier",
        "value",
        F.lit(PUT).alias("kind"),
        F.lit(seq).cast("long").alias("seq"),
    )


def write_snapshot(store: KeyedStore, df: DataFrame, spec: cat.TableSpec, seq: int = FIRST_LOAD_SEQ) -> None:
    """Write one table's snapshot to its existing target as a load of its own.

    The source rows are sorted by row key before they become cells: a task
    then sorts one row instead of a cell for each column.
    """
    rows = df.sortWithinPartitions(cl.snapshot_row_key(df, spec))
    store.write_target(spec.db, spec.table, snapshot_events(rows, spec, seq), new_load("snapshot"), in_order=True)


def snapshot_sync(
    store: KeyedStore,
    tables: DataFrame,
    columns: DataFrame,
    read_source: SourceReader,
    seq: int = FIRST_LOAD_SEQ,
) -> list[cat.TableSpec]:
    """Copy every selected source table into its keyed target.

    Targets are created (family ``properties``) for every selected table,
    including tables without rows; ``read_source`` returns a table's rows
    (for JDBC sources, :func:`cellmirror.sources.jdbc.read_partitioned`) or
    None when it has none to give.
    """
    specs = selected_specs(tables, columns)
    store.provision([(s.db, s.table) for s in specs])
    read = [(spec, rows) for spec in specs if (rows := read_source(spec)) is not None]
    if read:
        # one job copies all tables side by side
        events = reduce(DataFrame.unionByName, [snapshot_events(rows, spec, seq) for spec, rows in read])
        store.write(events, new_load("snapshot"), [(spec.db, spec.table) for spec, _ in read], deal=False)
    return specs


def landed_reader(land: Landing) -> SourceReader:
    """Rows of the landed source tables; other tables have none here."""
    available = {(d, t) for d, t in LANDED_SOURCES}

    def read(spec: cat.TableSpec) -> DataFrame | None:
        if (spec.db.lower(), spec.table.lower()) in available:
            return land.source_table(spec.db, spec.table)
        return None

    return read


def jdbc_reader(spark: SparkSession, src, custom_schemas: dict | None = None, rows_per_split: int | None = None) -> SourceReader:
    """Rows of each source table over JDBC, in range splits on its first integer key.

    The split count is ``max(1, ceil(rows / rows_per_split))`` from a row
    count run in the database; keyless tables and tables keyed by other
    types are read whole.  ``custom_schemas`` maps ``db.table`` to a
    ``customSchema`` string where the driver's types need correcting.
    """
    per_split = rows_per_split or jdbc.ROWS_PER_SPLIT

    def read(spec: cat.TableSpec) -> DataFrame | None:
        schema = (custom_schemas or {}).get(f"{spec.db}.{spec.table}".lower())
        return jdbc.read_partitioned(spark, src, spec.db, spec.table, spec.split_column, per_split, schema)

    return read


def snapshot_over_jdbc(
    store: KeyedStore,
    src: jdbc.JdbcSource,
    tables: DataFrame,
    columns: DataFrame,
    rows_per_split: int = jdbc.ROWS_PER_SPLIT,
    custom_schemas: dict | None = None,
    only: Iterable[tuple[str, str]] | None = None,
) -> DataFrame:
    """Copy every selected table of a database into its keyed target, in checked splits.

    Each table is read once and written down with the number of the split
    that read each row.  Its target is written only if the number and the
    balance of the splits are right; else ValueError is raised.  Returns the
    targets' live cells with ``split_no``.  ``only`` names the tables to read
    where the database lacks some that the catalog lists; those get empty
    targets.
    """
    spark, specs = store.spark, selected_specs(tables, columns)
    store.provision([(s.db, s.table) for s in specs])
    read, load_id, keys = jdbc_reader(spark, src, custom_schemas, rows_per_split), new_load("snapshot"), []
    for spec in specs if only is None else [s for s in specs if (s.db.lower(), s.table.lower()) in set(only)]:
        n_rows = jdbc.table_count(spark, src, spec.db, spec.table)
        if not n_rows:
            continue
        path = work_dir(spark, "jdbc_rows")
        # directly above the scan, a partition is a split
        read(spec).withColumn("_split_no", F.spark_partition_id()).write.parquet(path)
        rows = spark.read.parquet(path)
        splits = jdbc.split_count(n_rows, rows_per_split) if spec.split_column else 1
        jdbc.check_splits(rows, "_split_no", spec.split_column, splits)
        source = rows.drop("_split_no")
        store.write_target(spec.db, spec.table, snapshot_events(source, spec), load_id)
        target = F.lit(spec.db.lower()).alias("namespace"), F.lit(spec.table.lower()).alias("table_name")
        keys.append(rows.select(*target, cl.snapshot_row_key(source, spec).alias("row_key"), F.col("_split_no").alias("split_no")))
    cells = _store_output(store)
    if not keys:
        return cells.withColumn("split_no", F.lit(None).cast("int"))
    # rows of a keyless table that share a key come from its only split
    row = ["namespace", "table_name", "row_key"]
    split_of = reduce(DataFrame.unionByName, keys).groupBy(*row).agg(F.min("split_no").alias("split_no"))
    return cells.join(split_of, row)


def _store_output(store: KeyedStore, namespace: str | None = None, table: str | None = None) -> DataFrame:
    return store.live(namespace, table).select("namespace", "table_name", "row_key", "family", "qualifier", "value")


# --------------------------------------------------------------------------
# jobs over a landing folder


def snapshot_sync_job(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the selected source tables into a fresh store; return its live cells."""
    land = Landing(spark, folder)
    store = fresh_store(spark, "snapshot_sync")
    snapshot_sync(store, land.catalog_tables(), land.catalog_columns(), landed_reader(land))
    return _store_output(store)


def snapshot_write(spark: SparkSession, folder: str) -> DataFrame:
    """crm.contacts written twice as keyed rows into a new target, read back."""
    land = Landing(spark, folder)
    spec = cat.table_spec(land.catalog_columns(), "crm", "contacts")
    store = fresh_store(spark, "snapshot_write")
    store.provision([("crm", "contacts")])
    rows = land.source_table("crm", "contacts")
    for _ in range(2):
        write_snapshot(store, rows, spec)
    return store.live("crm", "contacts").select("row_key", "family", "qualifier", "value")


def _import_cells(store: KeyedStore, cells: DataFrame) -> None:
    """Bring a wide-column cell dump into a store as one load, versions kept."""
    events = kd.cell_events(cells)
    targets = [(r.namespace, r.table_name) for r in events.select("namespace", "table_name").distinct().collect()]
    store.provision(targets)
    store.write(events, new_load("import"), targets)


def snapshot_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate the stale crm:accounts target and reload it from crm.accounts."""
    land = Landing(spark, folder)
    store = fresh_store(spark, "full_refresh")
    _import_cells(store, land.replica_cells())
    store.truncate("crm", "accounts")
    spec = cat.table_spec(land.catalog_columns(), "crm", "accounts")
    write_snapshot(store, land.source_table("crm", "accounts"), spec)
    return store.live("crm", "accounts").select("row_key", "family", "qualifier", "value")


def snapshot_onto_existing_target(spark: SparkSession, folder: str) -> DataFrame:
    """Put a snapshot of crm.accounts over the existing crm:accounts target, deleting nothing."""
    land = Landing(spark, folder)
    store = fresh_store(spark, "onto_existing")
    _import_cells(store, kd.for_target(land.replica_cells(), "crm", "accounts"))
    newest = kd.for_target(land.replica_cells(), "crm", "accounts").agg(F.max("cell_ts")).collect()[0][0] or 0
    version = max(int(time.time() * 1000), int(newest) + 1)
    spec = cat.spec_for_frame(land.source_table("crm", "accounts"), "crm", "accounts", ("account_id",))
    write_snapshot(store, land.source_table("crm", "accounts"), spec, version)
    return store.live("crm", "accounts").select("row_key", "qualifier", "value")


def repair_mutations(live: DataFrame, source: DataFrame) -> DataFrame:
    """The fewest mutations that make a target's live cells match the source's.

    Both have ``row_key, qualifier, value``.  Returns ``op, row_key,
    qualifier, value``: a ``put`` for each source cell with another value
    than the live one (a missing cell counts as NULL), a ``delete`` for each
    live row that the source lacks.
    """
    # cells compress so well that parts of even size in bytes would hold very many of them to sort
    parts, cell = source.count() // CELLS_PER_TASK + 1, ["row_key", "qualifier"]
    known = live.withColumnRenamed("value", "_live").repartition(parts, *cell)
    both = source.repartition(parts, *cell).join(known, cell, "left")
    puts = both.where(~F.col("value").eqNullSafe(F.col("_live"))).select(F.lit("put").alias("op"), "row_key", "qualifier", "value")
    # a row's cells repeat its key, which compresses so well that one task would get the keys of very many rows
    gone = live.select("row_key").distinct().join(source.select("row_key").distinct(), "row_key", "left_anti")
    empty = F.lit(None).cast("string").alias("qualifier"), F.lit(None).cast("binary").alias("value")
    return puts.unionByName(gone.select(F.lit("delete").alias("op"), "row_key", *empty))


def repair_target(store: KeyedStore, namespace: str, table: str, source: DataFrame, family: str = "properties") -> DataFrame:
    """Bring one target in line with ``source`` cells by writing only what differs; return the mutations."""
    events = store.events(namespace, table)
    path = work_dir(store.spark, "repair")
    # written down, as both the cells and the keys of live rows are compared
    store.live(namespace, table).select("row_key", "qualifier", "value").write.parquet(f"{path}/live")
    repair_mutations(store.spark.read.parquet(f"{path}/live"), source).write.parquet(f"{path}/mutations")
    mutations = store.spark.read.parquet(f"{path}/mutations")
    newest = events.agg(F.max("version.seq")).first()[0] or 0
    version = F.lit(max(int(time.time() * 1000), newest + 1)).cast("long")
    kind = F.when(F.col("op") == "put", PUT).otherwise(DELETE_ROW)
    changes = mutations.select("row_key", F.lit(family).alias("family"), "qualifier", "value", kind.alias("kind"), version.alias("seq"))
    store.write_target(namespace, table, changes, new_load("repair"))
    return mutations


def replica_repair(spark: SparkSession, folder: str) -> DataFrame:
    """What it takes to bring the stale crm:accounts target in line with crm.accounts, applied to the target."""
    land = Landing(spark, folder)
    store = fresh_store(spark, "repair")
    _import_cells(store, land.replica_cells())
    key = codec.long_bytes(F.col("account_id")).alias("row_key")
    source = cl.rows_to_cells(land.source_table("crm", "accounts"), keep=[key]).select("row_key", "qualifier", "value")
    return repair_target(store, "crm", "accounts", source)


def snapshot_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Source row counts against the distinct row keys a snapshot writes."""
    land = Landing(spark, folder)
    specs = cat.table_specs(land.catalog_columns(), LANDED_SOURCES)
    parts = []
    for db, t in LANDED_SOURCES:
        spec = specs[(db, t)]
        rows = land.source_table(db, t)
        keyed = rows.select(cl.snapshot_row_key(rows, spec).alias("row_key"))
        parts.append(
            keyed.agg(F.count(F.lit(1)).alias("n_source"), F.count_distinct("row_key").alias("n_target")).select(
                F.lit(db).alias("namespace"), F.lit(t).alias("table_name"), "n_source", "n_target"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("n_collapsed", F.col("n_source") - F.col("n_target"))


# --------------------------------------------------------------------------
# row layouts


def encode_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every crm.accounts column in its stored byte layout, next to the account id."""
    rows = Landing(spark, folder).source_table("crm", "accounts")
    return cl.encode_columns(rows, keep=["account_id"])


def rows_to_cells(spark: SparkSession, folder: str) -> DataFrame:
    """One cell per crm.accounts row and column, NULL values kept as present cells."""
    rows = Landing(spark, folder).source_table("crm", "accounts")
    return cl.rows_to_cells(rows, keep=["account_id"])


def snapshot_row_key(spark: SparkSession, folder: str) -> DataFrame:
    """Row keys of crm.contacts from its catalog key (contact_no, then account_id)."""
    land = Landing(spark, folder)
    spec = cat.table_spec(land.catalog_columns(), "crm", "contacts")
    rows = land.source_table("crm", "contacts")
    return rows.select("contact_no", "account_id", cl.snapshot_row_key(rows, spec).alias("row_key"))


def _audit_keys(spark: SparkSession, folder: str, length_prefixed: bool) -> DataFrame:
    land = Landing(spark, folder)
    rows = land.source_table("crm", "audit_trail")
    spec = cat.spec_for_frame(rows, "crm", "audit_trail")
    return rows.select("*", cl.snapshot_row_key(rows, spec, length_prefixed).alias("row_key"))


def keyless_row_key(spark: SparkSession, folder: str) -> DataFrame:
    """Row keys of the keyless audit trail and how many source rows share each."""
    return _audit_keys(spark, folder, False).groupBy("row_key").agg(F.count(F.lit(1)).alias("n_rows"))


def length_prefixed_row_key(spark: SparkSession, folder: str) -> DataFrame:
    """Collision-free row keys of the audit trail and how many rows share each."""
    return _audit_keys(spark, folder, True).groupBy("row_key").agg(F.count(F.lit(1)).alias("n_rows"))


def row_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Row keys that two or more distinct audit-trail rows map to."""
    land = Landing(spark, folder)
    rows = land.source_table("crm", "audit_trail").distinct()
    spec = cat.spec_for_frame(rows, "crm", "audit_trail")
    keyed = rows.select(cl.snapshot_row_key(rows, spec).alias("row_key"))
    return keyed.groupBy("row_key").agg(F.count(F.lit(1)).alias("n_distinct")).where(F.col("n_distinct") >= 2)


# --------------------------------------------------------------------------
# reading targets back


ACCOUNT_CELL_TYPES = {
    "account_code": "string",
    "display_name": "string",
    "region_code": "int",
    "balance": "double",
    "is_active": "boolean",
    "updated_at": "timestamp",
    "note": "string",
}


def decode_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The live crm:accounts cells back as typed columns, one row per row key."""
    from pyspark.sql.types import _parse_datatype_string

    live = kd.keyed_scan(Landing(spark, folder).replica_cells(), "crm", "accounts")
    types = {n: _parse_datatype_string(t) for n, t in ACCOUNT_CELL_TYPES.items()}
    typed = cl.decode_cells(live, types)
    return typed.select("row_key", codec.bytes_to_long(F.col("row_key")).alias("account_id"), *types)


def reconcile_source_vs_replica(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of crm.accounts missing from, extra in, or different in its keyed copy."""
    land = Landing(spark, folder)
    rows = land.source_table("crm", "accounts")
    src = cl.rows_to_cells(rows, keep=[codec.long_bytes(F.col("account_id")).alias("row_key")])
    src = src.where(F.col("value").isNotNull()).select("row_key", "qualifier", F.col("value").alias("src"))
    rep = kd.keyed_scan(land.replica_cells(), "crm", "accounts").select("row_key", "qualifier", F.col("value").alias("rep"))
    both = src.join(rep, ["row_key", "qualifier"], "full_outer")
    differs = F.col("src").isNull() | F.col("rep").isNull() | (F.col("src") != F.col("rep"))
    per_row = both.groupBy("row_key").agg(
        F.count("src").alias("n_src"),
        F.count("rep").alias("n_rep"),
        F.sum(F.when(differs, 1).otherwise(0)).cast("int").alias("n_diff"),
    )
    status = (
        F.when(F.col("n_rep") == 0, "missing").when(F.col("n_src") == 0, "extra").when(F.col("n_diff") > 0, "differs")
    )
    return per_row.select(
        "row_key", codec.bytes_to_long(F.col("row_key")).alias("account_id"), status.alias("status"), "n_diff"
    ).where(F.col("status").isNotNull())
