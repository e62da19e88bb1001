"""Catalog jobs: the tables a snapshot copies and how each is keyed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellmirror.sources import catalog as cat
from cellmirror.sources.landing import Landing


def catalog_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Base tables a snapshot may copy, outside the excluded schemas."""
    return cat.catalog_tables(Landing(spark, folder).catalog_tables())


def catalog_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Primary-key columns of every table outside the system schemas."""
    return cat.catalog_primary_keys(Landing(spark, folder).catalog_columns())


def catalog_join(spark: SparkSession, folder: str) -> DataFrame:
    """Selected tables with their key columns; keyless tables keep one row of NULLs."""
    land = Landing(spark, folder)
    return cat.catalog_join(land.catalog_tables(), land.catalog_columns())


def table_key_specs(spark: SparkSession, folder: str) -> DataFrame:
    """One key specification per selected table, with its split column."""
    land = Landing(spark, folder)
    return cat.table_key_specs(land.catalog_tables(), land.catalog_columns())
