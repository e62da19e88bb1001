"""Column expressions that turn typed values into stored cell bytes and back.

Every function here returns a Spark ``Column`` built from built-in SQL
functions, so the conversion runs inside the JVM next to the scan and is
planned by Catalyst like any other projection.

Stored layouts (one per source type):

==============  ====================================================
bigint          8 bytes, big-endian two's complement
int             4 bytes, big-endian two's complement
tinyint         2 bytes, big-endian two's complement
smallint        UTF-8 text of the decimal value
decimal(p, s)   4-byte big-endian scale, then the shortest big-endian
                two's-complement unscaled value
double / float  8 / 4 bytes IEEE 754, big-endian
boolean         FF for true, 00 for false
date            UTF-8 ``yyyy-MM-dd``
timestamp       UTF-8 ``yyyy-MM-dd HH:mm:ss.f`` in UTC; trailing zeros of
                the fraction removed, at least one digit kept
string          UTF-8, unchanged
binary          unchanged
==============  ====================================================

NULL always encodes to NULL.
"""

from __future__ import annotations

from decimal import Context, Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# holds the digits of every decimal that Spark has
WIDE = Context(prec=60)


def _byte_ff() -> Column:
    return F.unhex(F.lit("FF"))
def _byte_00() -> Column:
    return F.unhex(F.lit("00"))


def _hex16(c: Column) -> Column:
    """Sixteen hex digits of a value widened to a signed 64-bit integer."""
    return F.lpad(F.hex(c.cast("long")), 16, "0")


def long_bytes(c: Column) -> Column:
    return F.unhex(_hex16(c))


def int_bytes(c: Column) -> Column:
    return F.unhex(F.substring(_hex16(c), 9, 8))


def short_bytes(c: Column) -> Column:
    return F.unhex(F.substring(_hex16(c), 13, 4))


def utf8_bytes(c: Column) -> Column:
    return F.encode(c, "UTF-8")


def bool_bytes(c: Column) -> Column:
    return F.when(c, _byte_ff()).when(~c, _byte_00())


def double_bytes(c: Column) -> Column:
    bits = F.reflect(F.lit("java.lang.Double"), F.lit("doubleToRawLongBits"), c.cast("double"))
    return F.when(c.isNotNull(), long_bytes(bits.cast("long")))


def float_bytes(c: Column) -> Column:
    bits = F.reflect(F.lit("java.lang.Float"), F.lit("floatToRawIntBits"), c.cast("float"))
    return F.when(c.isNotNull(), int_bytes(bits.cast("int")))


def date_bytes(c: Column) -> Column:
    return utf8_bytes(F.date_format(c, "yyyy-MM-dd"))


_DAY_MICROS = 86_400_000_000


def utc_timestamp_text(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.f`` in UTC, from the instant's epoch microseconds.

    Computed by arithmetic, so neither the session time zone nor its
    daylight-saving gaps and overlaps can shift the text.
    """
    micros = F.unix_micros(c.cast("timestamp"))
    day = F.floor(micros / F.lit(_DAY_MICROS)).cast("long")
    in_day = micros - day * F.lit(_DAY_MICROS)

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    secs = F.floor(in_day / F.lit(1_000_000)).cast("long")
    full = F.concat(
        F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
        F.lit(" "),
        two(F.floor(secs / 3600)),
        F.lit(":"),
        two(F.floor(secs / 60) % 60),
        F.lit(":"),
        two(secs % 60),
        F.lit("."),
        F.lpad((in_day % F.lit(1_000_000)).cast("string"), 6, "0"),
    )
    return F.when(c.isNotNull(), F.regexp_replace(full, "0{1,5}$", ""))


def timestamp_bytes(c: Column) -> Column:
    return utf8_bytes(utc_timestamp_text(c))


def _strip_sign_bytes(h: Column) -> Column:
    """Shortest two's-complement form of a big-endian hex string."""
    h = F.regexp_replace(h, "^(00)+(?=[0-7])", "")
    return F.regexp_replace(h, "^(FF)+(?=[89A-F])", "")


def _wide_decimal_bytes(c: Column, scale: int) -> Column:
    """Shortest two's-complement bytes of the digits of decimals that may not fit 64 bits."""

    def shortest(values: pd.Series) -> pd.Series:
        def one(v):
            if v is None or (isinstance(v, float) and pd.isna(v)):
                return None
            n = int(v.scaleb(scale, WIDE))
            return n.to_bytes((n + (n < 0)).bit_length() // 8 + 1, "big", signed=True)

        return values.map(one)

    return F.pandas_udf(shortest, T.BinaryType())(c)


def decimal_bytes(c: Column, precision: int, scale: int) -> Column:
    scale_hex = F.lit(f"{scale & 0xFFFFFFFF:08X}")
    if precision <= 18:
        unscaled = (c * F.lit(10**scale).cast("long")).cast("long")
        return F.when(c.isNotNull(), F.unhex(F.concat(scale_hex, _strip_sign_bytes(_hex16(unscaled)))))
    digits = _wide_decimal_bytes(c.cast(T.DecimalType(precision, scale)), scale)
    return F.when(c.isNotNull(), F.concat(F.unhex(scale_hex), digits))


def encode_value(c: Column, data_type: T.DataType) -> Column:
    """Bytes of ``c`` in the stored layout of ``data_type``."""
    if isinstance(data_type, T.LongType):
        out = long_bytes(c)
    elif isinstance(data_type, T.IntegerType):
        out = int_bytes(c)
    elif isinstance(data_type, T.ByteType):
        out = short_bytes(c)
    elif isinstance(data_type, T.ShortType):
        out = utf8_bytes(c.cast("string"))
    elif isinstance(data_type, T.DecimalType):
        out = decimal_bytes(c, data_type.precision, data_type.scale)
    elif isinstance(data_type, T.DoubleType):
        out = double_bytes(c)
    elif isinstance(data_type, T.FloatType):
        out = float_bytes(c)
    elif isinstance(data_type, T.BooleanType):
        out = bool_bytes(c)
    elif isinstance(data_type, T.DateType):
        out = date_bytes(c)
    elif isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        out = timestamp_bytes(c)
    elif isinstance(data_type, T.StringType):
        out = utf8_bytes(c)
    elif isinstance(data_type, T.BinaryType):
        out = c
    else:
        out = utf8_bytes(c.cast("string"))
    return out.cast("binary")


# ---------------------------------------------------------------------------
# decoding


def _sized(v: Column, n: int, out: Column) -> Column:
    return F.when(F.octet_length(v) == n, out)


def bytes_to_long(v: Column) -> Column:
    return _sized(v, 8, F.conv(F.hex(v), 16, -10).cast("long"))


def _signed(v: Column, n: int) -> Column:
    unsigned = F.conv(F.hex(v), 16, 10).cast("long")
    half = 1 << (8 * n - 1)
    return F.when(unsigned >= half, unsigned - F.lit(2 * half)).otherwise(unsigned)


def bytes_to_int(v: Column) -> Column:
    return _sized(v, 4, _signed(v, 4).cast("int"))


def bytes_to_tinyint(v: Column) -> Column:
    value = _signed(v, 2)
    return _sized(v, 2, F.when(value.between(-128, 127), value.cast("tinyint")))


def bytes_to_double(v: Column) -> Column:
    text = F.reflect(F.lit("java.lang.Double"), F.lit("longBitsToDouble"), bytes_to_long(v))
    return F.when(F.octet_length(v) == 8, text.cast("double"))


def bytes_to_float(v: Column) -> Column:
    text = F.reflect(F.lit("java.lang.Float"), F.lit("intBitsToFloat"), bytes_to_int(v))
    return F.when(F.octet_length(v) == 4, text.cast("float"))


def bytes_to_bool(v: Column) -> Column:
    return F.when(v == _byte_ff(), F.lit(True)).when(v == _byte_00(), F.lit(False))


def bytes_to_text(v: Column) -> Column:
    """UTF-8 text, NULL when the bytes are not valid UTF-8."""
    return _utf8_or_null(v)


def _utf8_or_null(v: Column) -> Column:
    return F.try_validate_utf8(v.cast("string"))


def bytes_to_decimal(v: Column, precision: int, scale: int) -> Column:
    """The exact decimal; NULL for bytes of another scale or with more digits than ``precision``."""
    stored_scale = F.conv(F.substring(F.hex(v), 1, 8), 16, 10).cast("long")
    ok = (F.octet_length(v) > 4) & (stored_scale == scale)
    if precision > 18:
        return F.when(ok, _wide_decimal(v, precision, scale))
    body = F.substring(F.hex(v), 9, 16)
    negative = F.substring(body, 1, 1).isin(*"89ABCDEF")
    padded = F.when(negative, F.lpad(body, 16, "F")).otherwise(F.lpad(body, 16, "0"))
    unscaled = F.conv(padded, 16, -10).cast("decimal(19,0)")
    # a product of these types keeps every digit; a quotient would be rounded
    value = unscaled * F.lit(Decimal(1).scaleb(-scale)).cast(T.DecimalType(max(scale, 1), scale)) if scale else unscaled
    return F.when(ok & (F.octet_length(v) <= 12), value.try_cast(T.DecimalType(precision, scale)))


def _wide_decimal(v: Column, precision: int, scale: int) -> Column:
    def read(values: pd.Series) -> pd.Series:
        def one(b):
            n = int.from_bytes(b[4:], "big", signed=True) if b is not None else None
            return Decimal(n).scaleb(-scale, WIDE) if n is not None and abs(n) < 10**precision else None

        return values.map(one)

    return F.pandas_udf(read, T.DecimalType(precision, scale))(v)


_TIMESTAMP_TEXT = r"^(\d{4}-\d{2}-\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?$"


def text_to_utc_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.f]`` as a UTC wall-clock time; NULL if malformed.

    The instant is built from the date and the time of day by arithmetic,
    so the session time zone (and its daylight-saving gaps) plays no part.
    """
    ok = text.rlike(_TIMESTAMP_TEXT)

    def part(i: int) -> Column:
        return F.regexp_extract(text, _TIMESTAMP_TEXT, i)

    day = F.try_to_date(part(1), "yyyy-MM-dd")
    h, m, sec = part(2).cast("int"), part(3).cast("int"), part(4).cast("int")
    frac = F.rpad(F.when(part(5) == "", F.lit("0")).otherwise(part(5)), 6, "0").cast("long")
    valid = ok & day.isNotNull() & (h < 24) & (m < 60) & (sec < 60)
    micros = (
        F.unix_date(day).cast("long") * F.lit(_DAY_MICROS)
        + (h.cast("long") * 3600 + m * 60 + sec) * F.lit(1_000_000)
        + frac
    )
    return F.when(valid, F.timestamp_micros(micros))


def decode_value(v: Column, data_type: T.DataType) -> Column:
    """Inverse of :func:`encode_value`: NULL for bytes of the wrong form.

    Empty bytes give '' for text columns and NULL for every other type.
    """
    if isinstance(data_type, T.LongType):
        return bytes_to_long(v)
    if isinstance(data_type, T.IntegerType):
        return bytes_to_int(v)
    if isinstance(data_type, T.ByteType):
        return bytes_to_tinyint(v)
    if isinstance(data_type, T.ShortType):
        return _utf8_or_null(v).try_cast("smallint")
    if isinstance(data_type, T.DecimalType):
        return bytes_to_decimal(v, data_type.precision, data_type.scale)
    if isinstance(data_type, T.DoubleType):
        return bytes_to_double(v)
    if isinstance(data_type, T.FloatType):
        return bytes_to_float(v)
    if isinstance(data_type, T.BooleanType):
        return bytes_to_bool(v)
    if isinstance(data_type, T.DateType):
        return F.try_to_date(_utf8_or_null(v), "yyyy-MM-dd")
    if isinstance(data_type, T.TimestampType):
        return text_to_utc_timestamp(_utf8_or_null(v))
    if isinstance(data_type, T.StringType):
        return _utf8_or_null(v)
    if isinstance(data_type, T.BinaryType):
        return v
    return _utf8_or_null(v).try_cast(data_type)
