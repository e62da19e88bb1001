"""Tables without a primary key, kept as distinct rows with a count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmirror.functions.sqltypes import TEXT_TYPES
from cellmirror.operators import changes as ch
from cellmirror.operators.typed import parse_cell
from cellmirror.plans.replica import table_changes
from cellmirror.sources.catalog import TableSpec, table_spec
from cellmirror.sources.landing import Landing


def _typed_image(image: int, spec: TableSpec) -> F.Column:
    """One row image of a change as a struct of typed columns; the last field of a repeated name wins."""
    fields = ch.image_fields(F.col("fields"), F.col("record_type"), image)
    value = lambda name: F.try_element_at(F.filter(fields, lambda f: F.lower(f["fieldname"]) == name.lower()), F.lit(-1))["value"]
    return F.struct(*(parse_cell(value(c.name), spec, c.name).alias(c.name) for c in spec.columns))


def counted_state(snapshot: DataFrame, records: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of a table without a key after its snapshot and changes: each distinct row with ``n_copies``.

    Each snapshot row is one copy.  An insert adds a copy of its row, a delete
    takes one away, and an update does both.  These sums don't depend on the
    order of changes; a record that was sent again counts once.  A change feed
    can't tell a NULL text from an empty one, so both count as empty.
    """
    op = F.col("record_type")
    images = F.array(
        F.struct(_typed_image(0, spec).alias("row"), F.when(op == "delete", -1).otherwise(1).alias("n")),
        F.when(op == "update", F.struct(_typed_image(1, spec).alias("row"), F.lit(-1).alias("n"))),
    )
    # narrow rows before the records are told apart by id
    changed = records.select("record_id", images.alias("images")).dropDuplicates(["record_id"]).select(F.explode("images").alias("i"))
    changed = changed.where("i IS NOT NULL").select("i.row.*", F.col("i.n").alias("_copies"))
    held = snapshot.select(*(F.col(c.name).cast(c.spark_type).alias(c.name) for c in spec.columns), F.lit(1).alias("_copies"))
    text = {c.name: F.coalesce(c.name, F.lit("")) for c in spec.columns if c.data_type.lower() in TEXT_TYPES}
    copies = held.unionByName(changed).withColumns(text).groupBy(*(c.name for c in spec.columns)).agg(F.sum("_copies").alias("n_copies"))
    return copies.where("n_copies > 0")


def audit_trail_state(spark: SparkSession, folder: str) -> DataFrame:
    """crm.audit_trail, which has no key, after its snapshot and the changes of both its feeds."""
    land = Landing(spark, folder)
    records = land.change_records().select("record_id", "record_type", "db", "table_name", "fields")
    records = records.unionByName(land.table("audit_changes").select(records.columns))
    spec = table_spec(land.catalog_columns(), "crm", "audit_trail")
    return counted_state(land.source_table("crm", "audit_trail"), table_changes(records, "crm", "audit_trail"), spec)
