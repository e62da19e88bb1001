"""The change envelope: its Spark schema and its Avro binary form.

Change messages are single Avro records with no header or framing, written
with this schema (field order matters)::

    record_id, instance, source_type, source_category,
    timestamp, checkpoint, record_type                      string
    db, table_name, record_recording, primary, fields_enc   union [string, null]
    isFirstInLogevent                                       union [boolean, null]
    fields                                                  union [array<field>, null]
    field: encoding string, fieldname string, type string, value bytes, isPrimary boolean

Unions list the value first, so index 0 is the value and 1 is NULL.

Encoding (:func:`encode_envelope`) is a Spark SQL expression.  Decoding
(:func:`decode_envelopes`) needs a byte cursor; written with SQL array
functions it would cost several interpreted lambda calls per varint, so it
runs as a ``mapInArrow`` step over Arrow batches instead, where the cursors
of all messages of a batch move together, field by field.  It accepts
exactly one complete record per message and reports why any other message
fails.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUIRED_STRINGS = ("record_id", "instance", "source_type", "source_category", "timestamp", "checkpoint", "record_type")
OPTIONAL_STRINGS = ("db", "table_name", "record_recording", "primary", "fields_enc")

FIELD_TYPE = T.StructType(
    [
        T.StructField("encoding", T.StringType(), True),
        T.StructField("fieldname", T.StringType(), True),
        T.StructField("type", T.StringType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("isPrimary", T.BooleanType(), True),
    ]
)
ENVELOPE_TYPE = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in REQUIRED_STRINGS + OPTIONAL_STRINGS]
    + [
        T.StructField("isFirstInLogevent", T.BooleanType(), True),
        T.StructField("fields", T.ArrayType(FIELD_TYPE, True), True),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_TYPE.fields]

# ---------------------------------------------------------------------------
# encoding, as SQL expressions


def _byte(n: Column) -> Column:
    return F.substring(F.lit(bytearray(range(256))), n.cast("int") + 1, F.lit(1))


def _zigzag_len(n: Column) -> Column:
    """Avro variable-length encoding of a length: seven bits a byte, and a flag on all bytes but the last.

    Spelled out for each size, since array functions would cost several calls for every byte.
    """
    n = n.cast("long") * 2
    part = lambda i: F.shiftright(n, 7 * i).bitwiseAND(F.lit(127))
    sizes = [F.concat(*(_byte(part(i).bitwiseOR(F.lit(128))) for i in range(last)), _byte(part(last))) for last in range(5)]
    out = F.when(n < 128, sizes[0])
    for last in range(1, 4):
        out = out.when(n < 1 << 7 * (last + 1), sizes[last])
    return out.when(n.isNotNull(), sizes[4])


def _avro_bytes(b: Column) -> Column:
    return F.concat(_zigzag_len(F.octet_length(b)), b)


def _avro_string(s: Column) -> Column:
    return _avro_bytes(F.encode(s, "UTF-8"))


def _avro_bool(b: Column) -> Column:
    return F.when(b, F.unhex(F.lit("01"))).otherwise(F.unhex(F.lit("00")))


def _nullable(c: Column, body: Column) -> Column:
    return F.when(c.isNull(), F.unhex(F.lit("02"))).otherwise(F.concat(F.unhex(F.lit("00")), body))


def _field(f: Column) -> Column:
    return F.concat(
        _avro_string(f["encoding"]),
        _avro_string(f["fieldname"]),
        _avro_string(f["type"]),
        _avro_bytes(f["value"]),
        _avro_bool(f["isPrimary"]),
    )


def encode_envelope(record: Column | None = None) -> Column:
    """Avro binary of one envelope; columns are read by name from ``record``
    (a struct) or from the row when ``record`` is None."""
    get = (lambda n: record[n]) if record is not None else F.col
    nothing = F.unhex(F.lit(""))
    # one small function for all texts: spelled out for each, they'd be too much code for the JVM to compile
    required = F.aggregate(F.array(*map(get, REQUIRED_STRINGS)), nothing, lambda acc, s: F.concat(acc, _avro_string(s)))
    optional = F.aggregate(F.array(*map(get, OPTIONAL_STRINGS)), nothing, lambda acc, s: F.concat(acc, _nullable(s, _avro_string(s))))
    parts = [required, optional]
    parts.append(_nullable(get("isFirstInLogevent"), _avro_bool(get("isFirstInLogevent"))))
    fields = get("fields")
    items = F.aggregate(fields, nothing, lambda acc, f: F.concat(acc, _field(f)))
    block = F.when(
        F.size(fields) == 0, F.unhex(F.lit("00"))
    ).otherwise(F.concat(_zigzag_len(F.size(fields)), items, F.unhex(F.lit("00"))))
    parts.append(_nullable(fields, block))
    return F.concat(*parts)


# ---------------------------------------------------------------------------
# decoding, over Arrow batches


class _Cursor:
    """One byte position in every message of a batch.

    A read moves the positions of the given (distinct) rows together and
    returns an array with a value for each.  A message that can't be read on
    keeps the first reason, stays at its end and yields zeros from then on.
    """

    def __init__(self, messages: pa.Array) -> None:
        messages = messages.cast(pa.binary())
        _, offsets, data = messages.buffers()
        n = len(messages)
        edges = np.frombuffer(offsets, np.int32)[messages.offset : messages.offset + n + 1].astype(np.int64)
        self.data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(1, np.uint8)
        self.pos, self.end = edges[:-1].copy(), edges[1:]
        self.failed, self.error = np.zeros(n, bool), np.full(n, None, object)
        self.fail(np.flatnonzero(messages.is_null().to_numpy(zero_copy_only=False)), "null_value")
        self.fail(np.flatnonzero(self.pos == self.end), "empty_value")

    def fail(self, rows: np.ndarray, reason: str) -> None:
        if len(rows):
            self.error[rows[~self.failed[rows]]] = reason
            self.failed[rows] = True
            self.pos[rows] = self.end[rows]

    def byte(self, rows: np.ndarray) -> np.ndarray:
        at = self.pos[rows]
        short = at >= self.end[rows]
        self.pos[rows] = at + 1
        value = self.data[np.minimum(at, len(self.data) - 1)]
        if short.any():
            self.fail(rows[short], "undecodable: truncated")
            value = np.where(short, 0, value)
        return value

    def long(self, rows: np.ndarray) -> np.ndarray:
        first = self.byte(rows)
        raw, more, shift = (first & 127).astype(np.uint64), np.flatnonzero(first > 127), 7
        while len(more):
            byte = self.byte(rows[more])
            if shift == 63:  # the tenth byte has room for one bit
                self.fail(rows[more[byte > 1]], "undecodable: varint too long")
                byte = byte & 1
            raw[more] |= (byte & 127).astype(np.uint64) << np.uint64(shift)
            more, shift = more[byte > 127], shift + 7
        value = (raw >> np.uint64(1)).astype(np.int64) ^ -(raw & np.uint64(1)).astype(np.int64)
        return np.where(self.failed[rows], 0, value)

    def span(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of the bytes or string that comes next."""
        length, start = self.long(rows), self.pos[rows]
        self.fail(rows[length < 0], "undecodable: negative length")
        self.fail(rows[length > self.end[rows] - start], "undecodable: truncated")
        length = np.where(self.failed[rows], 0, length)
        self.pos[rows] += length
        return start, length

    def boolean(self, rows: np.ndarray) -> np.ndarray:
        value = self.byte(rows)
        self.fail(rows[value > 1], "undecodable: invalid boolean")
        return value == 1

    def present(self, rows: np.ndarray) -> np.ndarray:
        """The rows whose union holds a value."""
        branch = self.long(rows)
        self.fail(rows[(branch != 0) & (branch != 1)], "undecodable: invalid union index")
        return rows[branch == 0]

    def copy(self, start: np.ndarray, length: np.ndarray) -> pa.Array:
        """The bytes of spans that lie one after the other in the batch."""
        if not len(start):
            return pa.array([], pa.binary())
        # every other value of this array is a span; those between them are the gaps
        edges = np.stack([start, start + length], 1).ravel().astype(np.int32)
        both = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(self.data)])
        return both.take(pa.array(np.arange(0, len(edges), 2)))

    def check_text(self, rows: np.ndarray, values: pa.Array) -> None:
        """Fail the rows whose value isn't valid UTF-8."""
        try:
            values.cast(pa.string())
        except pa.ArrowInvalid:
            self.fail(rows[[not _is_utf8(v) for v in values.to_pylist()]], "undecodable: invalid utf-8")


def _is_utf8(value: bytes) -> bool:
    try:
        value.decode("utf-8")
    except UnicodeDecodeError:
        return False
    return True


def _read_items(cursor: _Cursor, rows: np.ndarray) -> np.ndarray:
    """All items of the rows' arrays in message order: row, start and length of four values, and the flag.

    Each step reads one item of every message, so steps grow with the longest array only.
    """
    left, items = np.zeros(len(cursor.pos), np.int64), [np.zeros((10, 0), np.int64)]
    while len(rows):
        opening = rows[left[rows] == 0]
        count = cursor.long(opening)
        cursor.long(opening[count < 0])  # the block's size in bytes, not needed here
        left[opening] = np.abs(count)
        rows = rows[(left[rows] != 0) & ~cursor.failed[rows]]
        spans = [part for _ in range(4) for part in cursor.span(rows)]
        items.append(np.stack([rows, *spans, cursor.boolean(rows)]))
        left[rows] -= 1
    every = np.concatenate(items, 1)
    return every[:, np.argsort(every[0], kind="stable")]


def decode_batch(messages: pa.Array) -> tuple[list[pa.Array], pa.Array]:
    """The envelope columns of a batch of messages, and why a message has none."""
    cursor, every = _Cursor(messages), np.arange(len(messages))
    texts = []
    for name in REQUIRED_STRINGS + OPTIONAL_STRINGS:
        rows = every if name in REQUIRED_STRINGS else cursor.present(every)
        start, length, known = cursor.pos.copy(), np.zeros(len(every), np.int64), np.zeros(len(every), bool)
        start[rows], length[rows] = cursor.span(rows)
        known[rows] = True
        texts.append((cursor.copy(start, length), known))
        cursor.check_text(every, texts[-1][0])
    flagged, flag = np.zeros(len(every), bool), np.zeros(len(every), bool)
    rows = cursor.present(every)
    flagged[rows], flag[rows] = True, cursor.boolean(rows)
    listed = np.zeros(len(every), bool)
    rows = cursor.present(every)
    listed[rows] = True
    items = _read_items(cursor, rows)
    cursor.fail(np.flatnonzero(cursor.pos < cursor.end), "undecodable: trailing bytes")
    for i in (1, 3, 5):
        cursor.check_text(items[0], cursor.copy(items[i], items[i + 1]))

    good = ~cursor.failed
    columns = [pc.if_else(pa.array(known & good), text, None).cast(pa.string()) for text, known in texts]
    columns.append(pa.array(flag, mask=~(flagged & good)))
    items = items[:, good[items[0]]]
    values = [cursor.copy(items[i], items[i + 1]) for i in (1, 3, 5, 7)]
    values = [*(v.cast(pa.string()) for v in values[:3]), values[3], pa.array(items[9] == 1)]
    edges = np.append(0, np.cumsum(np.bincount(items[0], minlength=len(every)))).astype(np.int32)
    fields = pa.StructArray.from_arrays(values, FIELD_TYPE.names)
    columns.append(pa.ListArray.from_arrays(pa.array(edges), fields, mask=pa.array(~(listed & good))))
    return columns, pa.array(cursor.error, pa.string())


def _arrow_type(dt: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(dt)


def decode_envelopes(
    messages: DataFrame, value: str = "value", keep: list[str] | None = None, keep_value: bool = False
) -> DataFrame:
    """Decode the Avro column ``value`` of every message.

    Output: the ``keep`` columns (default: all but ``value``; with
    ``keep_value`` the raw bytes too), the 14 envelope columns, and
    ``decode_error`` (NULL when the message decoded; else ``null_value``,
    ``empty_value`` or the reason it is malformed).
    """
    keep = [c for c in (keep if keep is not None else messages.columns) if c != value]
    if keep_value:
        messages = messages.withColumn("_raw", F.col(value))
        keep = keep + ["_raw"]
    passthrough = T.StructType([messages.schema[c] for c in keep])
    out_schema = T.StructType(
        passthrough.fields + ENVELOPE_TYPE.fields + [T.StructField("decode_error", T.StringType(), True)]
    )
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType), True) for f in out_schema.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, errors = decode_batch(batch.column(value))
            arrays = [batch.column(c) for c in keep] + columns + [errors]
            yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, arrow_schema, strict=True)], schema=arrow_schema)

    return messages.select(*keep, value).mapInArrow(run, out_schema)
