"""Snapshot rows as keyed cells: encoding, row keys and the cell layout.

Every function is a single projection (``select``) over the typed source
frame, chosen from its schema, so a snapshot converts rows in the same stage
that reads them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmirror.functions import codec
from cellmirror.operators.typed import length_prefixed_key, row_key_of
from cellmirror.sources.catalog import TableSpec

DEFAULT_FAMILY = "properties"


def encode_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns as they are, then ``<column>_b``: each column's stored bytes."""
    encoded = [codec.encode_value(F.col(f.name), f.dataType).alias(f"{f.name}_b") for f in df.schema.fields]
    return df.select(*keep, *encoded)


def _encoded(df: DataFrame, names: Sequence[str]):
    types = {f.name.lower(): f.dataType for f in df.schema.fields}
    return [codec.encode_value(F.col(n), types[n.lower()]) for n in names]


def snapshot_row_key(df: DataFrame, spec: TableSpec, length_prefixed: bool = False):
    """Row key column of typed rows: key columns (or all columns) in ordinal order."""
    parts = _encoded(df, spec.row_key_columns)
    return length_prefixed_key(parts) if length_prefixed else row_key_of(parts)


def rows_to_cells(df: DataFrame, keep: Sequence[str] = (), family: str = DEFAULT_FAMILY) -> DataFrame:
    """One row per source row and column: ``keep``, family, qualifier (lower-cased name), value.

    A NULL value gives a present cell with a NULL value.
    """
    cells = F.array(
        *[
            F.struct(F.lit(f.name.lower()).alias("qualifier"), codec.encode_value(F.col(f.name), f.dataType).alias("value"))
            for f in df.schema.fields
        ]
    )
    return df.select(*keep, F.lit(family).alias("family"), F.inline(cells))


def snapshot_cells(df: DataFrame, spec: TableSpec, family: str = DEFAULT_FAMILY) -> DataFrame:
    """Keyed cells of a snapshot: ``row_key, family, qualifier, value``."""
    cells = F.array(
        *[
            F.struct(F.lit(f.name.lower()).alias("qualifier"), codec.encode_value(F.col(f.name), f.dataType).alias("value"))
            for f in df.schema.fields
        ]
    )
    return df.select(snapshot_row_key(df, spec).alias("row_key"), F.lit(family).alias("family"), F.inline(cells))


def decode_cells(live: DataFrame, types: dict, keys: Sequence[str] = ("row_key",)) -> DataFrame:
    """Typed columns back from live cells: one row per key.

    ``live`` has ``keys``, ``qualifier`` and ``value``; ``types`` maps each
    column name to its Spark type.  A missing cell or bytes of the wrong
    form give NULL.  Live cells are one per key and qualifier, so the pivot
    is a plain aggregation on the key.
    """
    raw = [F.max(F.when(F.col("qualifier") == name.lower(), F.col("value"))).alias(name) for name in types]
    by_row = live.groupBy(*keys).agg(*raw)
    return by_row.select(*keys, *[codec.decode_value(F.col(n), dt).alias(n) for n, dt in types.items()])
