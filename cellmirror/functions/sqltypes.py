"""Source catalog types: mapping to Spark types and parsing change text.

Change feeds carry every value as bytes of its text form.  Given the column's
catalog type, :func:`parse_text_value` turns those bytes into a typed Spark
value, which :func:`cellmirror.functions.codec.encode_value` can then store in
the same layout as a snapshot.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellmirror.functions import codec

# source type names whose values are text: empty bytes mean '' for these
TEXT_TYPES = frozenset(
    ["varchar", "char", "text", "tinytext", "mediumtext", "longtext", "enum", "set", "json"]
)
# source type names whose values are raw bytes
BINARY_TYPES = frozenset(["varbinary", "binary", "blob", "tinyblob", "mediumblob", "longblob"])

_DECIMAL = re.compile(r"decimal\((\d+)\s*,\s*(\d+)\)|numeric\((\d+)\s*,\s*(\d+)\)")


def spark_type(data_type: str, column_type: str | None = None) -> T.DataType:
    """Spark type that a JDBC read would give a column of this catalog type."""
    dt = (data_type or "").lower()
    ct = (column_type or dt).lower()
    unsigned = "unsigned" in ct
    if dt == "bigint":
        return T.DecimalType(20, 0) if unsigned else T.LongType()
    if dt in ("int", "integer", "mediumint"):
        return T.LongType() if unsigned else T.IntegerType()
    if dt == "smallint":
        return T.IntegerType() if unsigned else T.ShortType()
    if dt == "tinyint":
        return T.BooleanType() if ct.startswith("tinyint(1)") else T.ByteType()
    if dt in ("decimal", "numeric"):
        m = _DECIMAL.search(ct)
        if m:
            p, s = (int(g) for g in (m.group(1) or m.group(3), m.group(2) or m.group(4)))
            return T.DecimalType(p, s)
        return T.DecimalType(10, 0)
    if dt in ("double", "real"):
        return T.DoubleType()
    if dt == "float":
        return T.FloatType()
    if dt == "date":
        return T.DateType()
    if dt in ("datetime", "timestamp"):
        return T.TimestampType()
    if dt == "bit":
        return T.BooleanType() if ct in ("bit", "bit(1)") else T.BinaryType()
    if dt in BINARY_TYPES:
        return T.BinaryType()
    return T.StringType()


def parse_text_value(raw: Column, data_type: str, column_type: str | None = None) -> Column:
    """Typed value of a change cell whose bytes hold the value's text.

    Empty bytes mean NULL, except for text types where they mean ''.
    Binary columns keep their bytes.  Text that does not parse gives NULL.
    """
    target = spark_type(data_type, column_type)
    dt = (data_type or "").lower()
    if dt in BINARY_TYPES:
        return F.when(F.octet_length(raw) > 0, raw)
    text = codec.bytes_to_text(raw)
    if isinstance(target, T.StringType):
        return text
    empty = F.octet_length(raw) == 0
    if isinstance(target, T.BooleanType):
        typed = F.when(text == "1", F.lit(True)).when(text == "0", F.lit(False))
    elif isinstance(target, T.DateType):
        typed = F.try_to_date(text, "yyyy-MM-dd")
    elif isinstance(target, T.TimestampType):
        typed = codec.text_to_utc_timestamp(text)
    elif isinstance(target, T.BinaryType):
        typed = raw
    else:
        typed = text.try_cast(target)
    return F.when(~empty, typed).cast(target)
