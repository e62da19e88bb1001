"""The source database's catalog: which tables to copy and how they are keyed.

The inputs are frames shaped like MySQL's ``information_schema.tables`` and
``information_schema.columns`` (lower-case column names).  They are small
(one row per table or column), so the join to key columns is a broadcast
join and :func:`table_specs` may bring its result to the driver: it is table
metadata, not table data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellmirror.functions.sqltypes import spark_type

# schemas a snapshot never copies tables from
SNAPSHOT_EXCLUDED_SCHEMAS = ("mysql", "performance_schema", "datatech_department")
# schemas whose key columns are never read
KEY_EXCLUDED_SCHEMAS = ("mysql", "performance_schema", "information_schema")
SPLITTABLE_TYPES = ("int", "bigint")


def catalog_tables(
    tables: DataFrame,
    excluded_schemas: Sequence[str] = SNAPSHOT_EXCLUDED_SCHEMAS,
    table_names: Iterable[str] | None = None,
) -> DataFrame:
    """Base tables a snapshot may copy; ``table_names`` may narrow the list."""
    out = tables.where((F.col("table_type") == "BASE TABLE") & ~F.col("table_schema").isin(list(excluded_schemas)))
    names = list(table_names or [])
    if names:
        out = out.where(F.col("table_name").isin(names))
    return out.select("table_schema", "table_name", "create_time")


def catalog_primary_keys(columns: DataFrame, excluded_schemas: Sequence[str] = KEY_EXCLUDED_SCHEMAS) -> DataFrame:
    """Primary-key columns of every table outside the excluded schemas."""
    return columns.where(
        (F.lower("column_key") == "pri") & ~F.col("table_schema").isin(list(excluded_schemas))
    ).select("table_schema", "table_name", "column_name", "ordinal_position", "data_type")


def catalog_join(
    tables: DataFrame,
    columns: DataFrame,
    table_names: Iterable[str] | None = None,
) -> DataFrame:
    """Selected tables with their key columns; a keyless table keeps one row of NULLs."""
    selected = catalog_tables(tables, table_names=table_names).select("table_schema", "table_name")
    keys = catalog_primary_keys(columns)
    return selected.join(keys, ["table_schema", "table_name"], "left")


def table_key_specs(tables: DataFrame, columns: DataFrame, table_names: Iterable[str] | None = None) -> DataFrame:
    """One key specification per selected table, keys sorted by position."""
    joined = catalog_join(tables, columns, table_names)
    key = F.struct(
        F.col("ordinal_position").alias("pos"), F.col("column_name").alias("name"), F.col("data_type").alias("type")
    )
    specs = joined.groupBy(F.col("table_schema").alias("db"), "table_name").agg(
        F.array_sort(F.collect_list(F.when(F.col("column_name").isNotNull(), key))).alias("keys")
    )
    first = F.try_element_at(F.col("keys"), F.lit(1))
    return specs.select(
        "db",
        "table_name",
        "keys",
        F.when(F.lower(first["type"]).isin(*SPLITTABLE_TYPES), first["name"]).alias("split_column"),
        (F.size("keys") == 0).alias("keyless"),
    )


@dataclass(frozen=True)
class SourceColumn:
    name: str
    data_type: str
    column_type: str
    position: int

    @property
    def spark_type(self) -> T.DataType:
        return spark_type(self.data_type, self.column_type)


@dataclass(frozen=True)
class TableSpec:
    """Columns and key of one source table, in ordinal order."""

    db: str
    table: str
    columns: tuple[SourceColumn, ...]
    keys: tuple[str, ...] = field(default=())

    @property
    def keyless(self) -> bool:
        return not self.keys

    @property
    def row_key_columns(self) -> tuple[str, ...]:
        """Columns the row key is built from: the key, or every column."""
        return self.keys or tuple(c.name for c in self.columns)

    @property
    def split_column(self) -> str | None:
        if self.keys:
            first = self.column(self.keys[0])
            if first.data_type.lower() in SPLITTABLE_TYPES:
                return first.name
        return None

    def column(self, name: str) -> SourceColumn:
        for c in self.columns:
            if c.name.lower() == name.lower():
                return c
        raise KeyError(name)

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])


def table_specs(columns: DataFrame, tables: Iterable[tuple[str, str]] | None = None) -> dict[tuple[str, str], TableSpec]:
    """Collect the column lists of the named tables (all tables when None).

    Names are matched ignoring case; the dictionary is keyed by the
    lower-cased ``(db, table)``.
    """
    cols = columns
    wanted = [(d.lower(), t.lower()) for d, t in (tables or [])]
    if wanted:
        cond = F.lit(False)
        for d, t in wanted:
            cond = cond | ((F.lower("table_schema") == d) & (F.lower("table_name") == t))
        cols = cols.where(cond)
    rows = cols.select(
        "table_schema", "table_name", "column_name", "data_type", "column_type", "column_key", "ordinal_position"
    ).collect()
    grouped: dict[tuple[str, str], list] = {}
    for r in rows:
        grouped.setdefault((r.table_schema.lower(), r.table_name.lower()), []).append(r)
    specs = {}
    for k, rs in grouped.items():
        rs = sorted(rs, key=lambda r: r.ordinal_position)
        cols_ = tuple(SourceColumn(r.column_name, r.data_type, r.column_type or r.data_type, r.ordinal_position) for r in rs)
        keys = tuple(r.column_name for r in rs if (r.column_key or "").lower() == "pri")
        specs[k] = TableSpec(rs[0].table_schema, rs[0].table_name, cols_, keys)
    return specs


def table_spec(columns: DataFrame, db: str, table: str) -> TableSpec:
    specs = table_specs(columns, [(db, table)])
    try:
        return specs[(db.lower(), table.lower())]
    except KeyError:
        raise KeyError(f"{db}.{table} is not in the catalog") from None


def spec_for_frame(df: DataFrame, db: str, table: str, keys: Sequence[str] = ()) -> TableSpec:
    """A spec from a typed frame's own schema, for sources without a catalog."""
    cols = []
    for i, f in enumerate(df.schema.fields, start=1):
        data_type, column_type = _catalog_names(f.dataType)
        cols.append(SourceColumn(f.name, data_type, column_type, i))
    return TableSpec(db, table, tuple(cols), tuple(keys))


def _catalog_names(dt: T.DataType) -> tuple[str, str]:
    """``(data_type, column_type)`` a MySQL catalog would list for a Spark type."""
    if isinstance(dt, T.LongType):
        return "bigint", "bigint(20)"
    if isinstance(dt, T.IntegerType):
        return "int", "int(11)"
    if isinstance(dt, T.ShortType):
        return "smallint", "smallint(6)"
    if isinstance(dt, T.ByteType):
        return "tinyint", "tinyint(4)"
    if isinstance(dt, T.BooleanType):
        return "tinyint", "tinyint(1)"
    if isinstance(dt, T.DecimalType):
        return "decimal", f"decimal({dt.precision},{dt.scale})"
    if isinstance(dt, T.DoubleType):
        return "double", "double"
    if isinstance(dt, T.FloatType):
        return "float", "float"
    if isinstance(dt, T.DateType):
        return "date", "date"
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "datetime", "datetime(6)"
    if isinstance(dt, T.BinaryType):
        return "varbinary", "varbinary(255)"
    return "text", "text"
