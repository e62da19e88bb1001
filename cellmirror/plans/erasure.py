"""Erasing personal data of deleted rows from a landed change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmirror.operators import changes as ch
from cellmirror.operators.reads import row_changes
from cellmirror.plans.replica import replica_state, table_changes
from cellmirror.session import work_dir
from cellmirror.sources.catalog import table_spec
from cellmirror.sources.landing import Landing


def _is_named(field: Column, name: str) -> Column:
    return F.lower(field["fieldname"]) == name.lower()


def erase_values(records: DataFrame, erased: DataFrame, key: str) -> DataFrame:
    """Empty all values but keys in every row image whose field ``key`` has one of the ``erased`` ids.

    ``erased`` has one column of distinct numbers.  An update has two images,
    at even and odd positions; any other record is one.  Fields named ``key``
    and those marked as primary keep their values.  Every record of the feed is
    searched, whatever its table.  Messages landed twice are given once.
    """
    rows, ids = ch.distinct_messages(records), erased.toDF("_erased")
    image = lambda i: F.when(F.col("record_type") == "update", i % 2).otherwise(0)
    named = F.filter(F.transform("fields", lambda f, i: F.when(_is_named(f, key), F.struct(image(i).alias("image"), f["value"].cast("string").try_cast("decimal(38,0)").alias("id")))), lambda x: x.isNotNull())
    held = rows.select(*ch.POSITION, F.explode(F.array_distinct(named)).alias("_named"))
    hit = held.join(ids, F.col("_named.id") == F.col("_erased"), "left_semi")
    hit = hit.groupBy(*ch.POSITION).agg(F.collect_set("_named.image").alias("_images"))  # 0, 1 or both

    def clean(field: Column, i: Column) -> Column:
        kept = F.coalesce(field["isPrimary"], F.lit(False)) | F.coalesce(_is_named(field, key), F.lit(False))
        return F.when(kept | ~F.array_contains("_images", image(i)), field).otherwise(field.withField("value", F.unhex(F.lit(""))))

    fields = F.when(F.col("_images").isNull(), F.col("fields")).otherwise(F.transform("fields", clean))
    return rows.join(hit, list(ch.POSITION), "left").withColumn("fields", fields).select(records.columns)


def erase_deleted_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed without personal data of deleted accounts, written as a table; the replica stays the same."""
    land = Landing(spark, folder)
    records, spec = land.change_records(), table_spec(land.catalog_columns(), "crm", "accounts")
    deletes = table_changes(records, "crm", "accounts").where("record_type = 'delete'")
    gone = row_changes(deletes, spec).select(F.col("_key").alias("id")).distinct()
    live = replica_state(spark, folder).select(F.col("account_id").alias("id"))
    path = f"{work_dir(spark, 'erased')}/change_records"
    erase_values(records, gone.join(live, "id", "left_anti"), "account_id").write.parquet(path)
    return spark.read.parquet(path)
