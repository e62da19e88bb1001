"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state.

Each constant computes, over the landed tables registered as views under
their own names, what the job of the same name returns.  They are written
from the tables' meaning, independently of the Spark plans, and the test
suite compares the two.
"""

# Row changes, one per message, with their fields numbered from 0.
_FIELDS = """
recs AS (
  SELECT DISTINCT kafka_partition, kafka_offset, record_id, record_type, db, table_name, "primary", fields,
         "timestamp"
  FROM change_records
  WHERE record_type IN ('insert', 'update', 'delete')
    AND db IS NOT NULL AND table_name IS NOT NULL AND fields IS NOT NULL
),
f AS (
  SELECT kafka_partition AS p, kafka_offset AS o, record_id, TRY_CAST(record_id AS BIGINT) AS seq,
         record_type AS op, db, table_name, lower(db) AS ns, lower(table_name) AS tbl, "timestamp" AS ts,
         coalesce(regexp_matches("primary", '\\S'), false) AS named,
         unnest(fields) AS fld, generate_subscripts(fields, 1) - 1 AS i
  FROM recs
),
img AS (
  SELECT *, 0 AS image FROM f WHERE op <> 'update' OR i % 2 = 0
  UNION ALL
  SELECT *, 1 AS image FROM f WHERE op = 'update' AND i % 2 = 1
),
keys AS (
  SELECT p, o, image,
         coalesce(unhex(string_agg(hex(fld.value), '' ORDER BY i) FILTER (WHERE NOT named OR fld.isPrimary)), ''::BLOB) AS k
  FROM img GROUP BY p, o, image
),
cells AS (
  SELECT p, o, any_value(record_id) AS record_id, any_value(seq) AS seq, any_value(op) AS op,
         any_value(db) AS db, any_value(table_name) AS table_name, any_value(ns) AS ns, any_value(tbl) AS tbl,
         lower(fld.fieldname) AS q, arg_max_null(fld.value, i) AS v
  FROM img WHERE image = 0 GROUP BY p, o, q
),
msgs AS (
  SELECT DISTINCT p, o, record_id, seq, op, db, table_name, ns, tbl, ts FROM f
),
muts AS (
  SELECT m.*, k0.k AS row_key, k1.k AS old_key
  FROM msgs m JOIN keys k0 ON k0.p = m.p AND k0.o = m.o AND k0.image = 0
  LEFT JOIN keys k1 ON k1.p = m.p AND k1.o = m.o AND k1.image = 1 AND m.op = 'update'
)
"""

_FOLD = """
puts AS (
  SELECT c.ns, c.tbl, m.row_key AS rk, c.q, c.v, c.seq
  FROM cells c JOIN muts m ON m.p = c.p AND m.o = c.o
  WHERE c.op IN ('insert', 'update') AND c.seq IS NOT NULL
),
dels AS (
  SELECT ns, tbl, row_key AS rk, seq FROM muts WHERE op = 'delete' AND seq IS NOT NULL
  UNION ALL
  SELECT ns, tbl, old_key, seq FROM muts WHERE op = 'update' AND old_key <> row_key AND seq IS NOT NULL
),
d AS (SELECT ns, tbl, rk, max(seq) AS d FROM dels GROUP BY ALL),
live AS (
  SELECT puts.ns, puts.tbl, puts.rk, q, arg_max_null(v, seq) AS v, max(seq) AS seq
  FROM puts LEFT JOIN d USING (ns, tbl, rk)
  WHERE d.d IS NULL OR puts.seq > d.d
  GROUP BY ALL
)
"""

APPLY_CHANGES = f"""
WITH {_FIELDS}, {_FOLD}
SELECT ns AS namespace, tbl AS table_name, rk AS row_key, q AS qualifier, v AS value FROM live
"""

REPLICA_STATE_AS_OF = APPLY_CHANGES.replace(
    "AND db IS NOT NULL AND table_name IS NOT NULL AND fields IS NOT NULL",
    "AND db IS NOT NULL AND table_name IS NOT NULL AND fields IS NOT NULL AND TRY_CAST(\"timestamp\" AS BIGINT) <= 1773532800",
)

COMPACT_MUTATION_LOG = f"""
WITH {_FIELDS}, {_FOLD}
SELECT ns AS namespace, tbl AS table_name, rk AS row_key, q AS qualifier, v AS value, seq FROM live
UNION ALL
SELECT ns, tbl, rk, NULL, NULL, d FROM d
"""

CHANGES_TO_MUTATIONS = f"""
WITH {_FIELDS}
SELECT c.p AS kafka_partition, c.o AS kafka_offset, c.record_id, c.db, c.table_name, c.op, m.row_key,
       c.q AS qualifier, c.v AS value
FROM cells c JOIN muts m ON m.p = c.p AND m.o = c.o
"""

CHANGE_ROW_KEY = """
WITH recs AS (
  SELECT DISTINCT kafka_partition, kafka_offset, record_id, record_type, "primary", fields
  FROM change_records WHERE record_type IN ('insert', 'update', 'delete') AND fields IS NOT NULL
),
f AS (
  SELECT kafka_partition AS p, kafka_offset AS o, record_id, record_type AS op,
         coalesce(regexp_matches("primary", '\\S'), false) AS named,
         unnest(fields) AS fld, generate_subscripts(fields, 1) - 1 AS i
  FROM recs
)
SELECT r.kafka_partition, r.kafka_offset, r.record_id,
       coalesce((SELECT unhex(string_agg(hex(fld.value), '' ORDER BY i)) FROM f
                 WHERE f.p = r.kafka_partition AND f.o = r.kafka_offset
                   AND (f.op <> 'update' OR f.i % 2 = 0) AND (NOT f.named OR f.fld.isPrimary)), ''::BLOB) AS row_key
FROM recs r
"""

ROUTE_CHANGES = f"""
WITH {_FIELDS}
SELECT ns AS namespace, tbl AS table_name, op, count(*) AS n_changes FROM muts GROUP BY ALL
"""

KEY_CHANGE_UPDATES = f"""
WITH {_FIELDS}
SELECT DISTINCT record_id, ns AS namespace, tbl AS table_name, old_key, row_key AS new_key
FROM muts WHERE op = 'update' AND old_key <> row_key
"""

HOT_KEY_REPORT = f"""
WITH {_FIELDS},
per_record AS (SELECT DISTINCT record_id, ns, tbl, row_key FROM muts),
counts AS (SELECT ns, tbl, row_key, count(*) AS n FROM per_record GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n DESC, ns, tbl, row_key) AS INTEGER) AS rank,
       ns AS namespace, tbl AS table_name, row_key, n AS n_changes,
       n / (SELECT count(*) FROM per_record) AS share
FROM counts ORDER BY n DESC, ns, tbl, row_key LIMIT 10
"""

ROW_HISTORY = f"""
WITH {_FIELDS},
acc AS (
  SELECT DISTINCT m.record_id, m.seq, m.op, m.row_key, m.ts,
         (SELECT count(DISTINCT q) FROM cells c WHERE c.p = m.p AND c.o = m.o) AS n_cells
  FROM muts m WHERE ns = 'crm' AND tbl = 'accounts' AND seq IS NOT NULL
)
SELECT row_key, record_id, op,
       CAST(row_number() OVER (PARTITION BY row_key ORDER BY seq) AS INTEGER) AS version_no,
       CAST(n_cells AS INTEGER) AS n_cells,
       to_timestamp(CAST(ts AS BIGINT)) AS committed_at
FROM acc
"""

CHANGED_KEYS_BETWEEN = f"""
WITH {_FIELDS},
w AS (SELECT * FROM muts WHERE TRY_CAST(ts AS BIGINT) >= 1773100800 AND TRY_CAST(ts AS BIGINT) < 1773187200
      AND seq IS NOT NULL),
touched AS (
  SELECT ns, tbl, row_key AS k, op, record_id, seq FROM w
  UNION ALL
  SELECT ns, tbl, old_key, 'delete', record_id, seq FROM w WHERE op = 'update' AND old_key <> row_key
)
SELECT ns AS namespace, tbl AS table_name, k AS row_key, count(DISTINCT record_id) AS n_changes,
       arg_max(op, seq) AS last_op, arg_max(record_id, seq) AS last_record_id
FROM touched GROUP BY ALL
"""

FILTER_CHANGE_TYPES = """
SELECT kafka_partition, kafka_offset, record_id, record_type FROM change_records
WHERE record_type IN ('insert', 'update', 'delete')
"""

FILTER_CHANGE_TABLES = """
SELECT kafka_partition, kafka_offset, db, table_name FROM change_records WHERE lower(table_name) IN ('accounts')
"""

DEDUPE_REDELIVERED_CHANGES = """
SELECT record_id, arg_min(kafka_partition, (broker_ts, kafka_partition, kafka_offset)) AS kafka_partition,
       arg_min(kafka_offset, (broker_ts, kafka_partition, kafka_offset)) AS kafka_offset, count(*) AS n_copies
FROM change_records GROUP BY record_id
"""

LATE_CHANGE_REPORT = """
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, TRY_CAST(record_id AS BIGINT) AS seq, broker_ts,
                  TRY_CAST("timestamp" AS BIGINT) AS t FROM change_records),
r AS (SELECT *, max(seq) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM m)
SELECT kafka_partition, count(*) AS n_messages, count(*) FILTER (WHERE before > seq) AS n_late,
       max(epoch(broker_ts) - t) AS max_lag_s
FROM r GROUP BY kafka_partition
"""

KEYED_SCAN = """
WITH c AS (SELECT * FROM replica_cells WHERE lower(namespace) = 'crm' AND lower(table_name) = 'accounts'),
puts AS (SELECT * FROM c WHERE cell_type = 'Put'),
dc AS (SELECT row_key, family, qualifier, max(cell_ts) AS t FROM c WHERE cell_type = 'DeleteColumn' GROUP BY ALL),
df AS (SELECT row_key, family, max(cell_ts) AS t FROM c WHERE cell_type = 'DeleteFamily' GROUP BY ALL),
unmasked AS (
  SELECT puts.* FROM puts
  LEFT JOIN dc ON dc.row_key = puts.row_key AND dc.family = puts.family AND dc.qualifier = puts.qualifier
  LEFT JOIN df ON df.row_key = puts.row_key AND df.family = puts.family
  WHERE (dc.t IS NULL OR dc.t < puts.cell_ts) AND (df.t IS NULL OR df.t < puts.cell_ts)
)
SELECT row_key, qualifier, arg_max_null(value, cell_ts) AS value, max(cell_ts) AS cell_ts FROM unmasked GROUP BY ALL
"""

KEYED_RANGE_SCAN = (
    KEYED_SCAN.replace("'accounts'", "'legacyimport'")
    .replace("SELECT row_key, qualifier, arg_max_null(value, cell_ts) AS value, max(cell_ts) AS cell_ts",
             "SELECT row_key, qualifier, arg_max_null(value, cell_ts) AS value")
    .replace("FROM unmasked GROUP BY ALL", "FROM unmasked WHERE row_key >= '1'::BLOB AND row_key < '2'::BLOB GROUP BY ALL")
)

KEYED_GET = (
    KEYED_SCAN.replace("SELECT row_key, qualifier, arg_max_null(value, cell_ts) AS value, max(cell_ts) AS cell_ts",
                       "SELECT qualifier, arg_max_null(value, cell_ts) AS value")
    .replace("FROM unmasked GROUP BY ALL", "FROM unmasked WHERE row_key = unhex('000000E8990A4601') GROUP BY ALL")
)

CATALOG_TABLES = """
SELECT table_schema, table_name, create_time FROM src_catalog_tables
WHERE table_type = 'BASE TABLE' AND table_schema NOT IN ('mysql', 'performance_schema', 'datatech_department')
"""

CATALOG_PRIMARY_KEYS = """
SELECT table_schema, table_name, column_name, ordinal_position, data_type FROM src_catalog_columns
WHERE lower(column_key) = 'pri' AND table_schema NOT IN ('mysql', 'performance_schema', 'information_schema')
"""

CATALOG_JOIN = f"""
SELECT t.table_schema, t.table_name, k.column_name, k.ordinal_position, k.data_type
FROM ({CATALOG_TABLES}) t LEFT JOIN ({CATALOG_PRIMARY_KEYS}) k USING (table_schema, table_name)
"""

CONSUMER_LAG = """
WITH ends AS (SELECT topic, kafka_partition, max(kafka_offset) + 1 AS end_offset FROM change_messages GROUP BY ALL),
last AS (SELECT group_id, topic, kafka_partition, arg_max(committed_offset, (commit_ts, committed_offset)) AS committed_offset
         FROM consumer_commits GROUP BY ALL),
groups AS (SELECT DISTINCT group_id, topic FROM consumer_commits)
SELECT g.group_id, e.kafka_partition, l.committed_offset, e.end_offset, e.end_offset - l.committed_offset AS lag
FROM groups g JOIN ends e USING (topic)
LEFT JOIN last l ON l.group_id = g.group_id AND l.topic = e.topic AND l.kafka_partition = e.kafka_partition
"""





_ACCOUNT_PARSE = {
    "account_id": "TRY_CAST(TRY(decode(v)) AS BIGINT)",
    "account_code": "TRY(decode(v))",
    "display_name": "TRY(decode(v))",
    "region_code": "TRY_CAST(TRY(decode(v)) AS INTEGER)",
    "tier": "TRY_CAST(TRY(decode(v)) AS TINYINT)",
    "priority": "TRY_CAST(TRY(decode(v)) AS SMALLINT)",
    "credit_limit": "TRY_CAST(TRY(decode(v)) AS DECIMAL(12, 2))",
    "balance": "TRY_CAST(TRY(decode(v)) AS DOUBLE)",
    "score": "TRY_CAST(TRY(decode(v)) AS FLOAT)",
    "is_active": "CASE TRY(decode(v)) WHEN '1' THEN true WHEN '0' THEN false END",
    "opened_on": "TRY_CAST(TRY(decode(v)) AS DATE)",
    "updated_at": "TRY_CAST(TRY(decode(v)) || '+00' AS TIMESTAMPTZ)",
    "avatar_hash": "CASE WHEN octet_length(v) > 0 THEN v END",
    "note": "TRY(decode(v))",
}

def _typed_state(ns: str, tbl: str, keys: list, parse: dict, snapshot: str | None) -> str:
    """Typed rows of one table after an optional snapshot and all its changes.

    ``keys`` lists ``(column, kind)`` of the primary key; rows are matched by
    the key's stored bytes, built from the parsed values.  ``parse`` maps
    each column to a DuckDB expression of its raw change bytes ``v``.
    """
    key_names = [c for c, _ in keys]
    picks = ", ".join(f"max(v) FILTER (WHERE q = '{c}') AS f_{c}" for c in key_names)
    parsed = {c: parse[c].replace("(v)", f"(f_{c})").replace(" v ", f" f_{c} ") for c in key_names}
    key_bytes = " || ".join(f"coalesce({_enc(f'({parsed[c]})', kind)}, ''::BLOB)" for c, kind in keys)
    complete = " AND ".join(f"({parsed[c]}) IS NOT NULL" for c in key_names)
    key_ctes = ",".join(
        f"""
k{n} AS (
  SELECT p, o, {key_bytes} AS kv, {complete} AS ok FROM (
    SELECT p, o, {picks} FROM (
      SELECT p, o, lower(fld.fieldname) AS q, arg_max_null(fld.value, i) AS v
      FROM img WHERE image = {n} AND ns = '{ns}' AND tbl = '{tbl}' GROUP BY p, o, q
    ) GROUP BY p, o
  )
)"""
        for n in (0, 1)
    )
    typed_cols = ",\n         ".join(
        f"max(CASE WHEN q = '{c}' THEN {expr} END) AS c_{c}, bool_or(q = '{c}') AS has_{c}" for c, expr in parse.items()
    )
    if snapshot:
        tail = f"""
snap AS (
  SELECT s.*, {_key(keys)} AS sk FROM {snapshot} s
  WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.k = {_key(keys)})
),
ids AS (SELECT sk AS k FROM snap UNION SELECT k FROM typed)
SELECT """ + ",\n       ".join(f"CASE WHEN t.has_{c} THEN t.c_{c} ELSE s.{c} END AS {c}" for c in parse) + """
FROM ids LEFT JOIN typed t ON t.k = ids.k LEFT JOIN snap s ON s.sk = ids.k
"""
    else:
        tail = """
SELECT """ + ",\n       ".join(f"t.c_{c} AS {c}" for c in parse) + """
FROM typed t
"""
    return f"""WITH {_FIELDS}, {key_ctes},
m AS (
  SELECT msgs.p, msgs.o, msgs.seq, msgs.op, k0.kv AS k, CASE WHEN k1.ok THEN k1.kv END AS old
  FROM msgs JOIN k0 ON k0.p = msgs.p AND k0.o = msgs.o
  LEFT JOIN k1 ON k1.p = msgs.p AND k1.o = msgs.o AND msgs.op = 'update'
  WHERE msgs.ns = '{ns}' AND msgs.tbl = '{tbl}' AND msgs.seq IS NOT NULL AND k0.ok
),
puts AS (
  SELECT m.k, c.q, c.v, m.seq FROM m JOIN cells c ON c.p = m.p AND c.o = m.o
  WHERE m.op IN ('insert', 'update') AND c.q IN ({", ".join(f"'{c}'" for c in parse)})
),
dels AS (
  SELECT k, seq FROM m WHERE op = 'delete'
  UNION ALL SELECT old, seq FROM m WHERE op = 'update' AND old IS NOT NULL AND old <> k
),
d AS (SELECT k, max(seq) AS d FROM dels GROUP BY k),
live AS (
  SELECT puts.k, q, arg_max_null(v, seq) AS v FROM puts LEFT JOIN d USING (k)
  WHERE d.d IS NULL OR puts.seq > d.d GROUP BY ALL
),
typed AS (
  SELECT k, {typed_cols}
  FROM live GROUP BY k
),{tail}"""


CHANGE_HISTORY_INTERVALS = f"""
WITH {_FIELDS},
acc AS (
  SELECT DISTINCT record_id, seq, op, row_key, CAST(ts AS BIGINT) AS t
  FROM muts WHERE ns = 'crm' AND tbl = 'accounts' AND seq IS NOT NULL
),
bal AS (
  SELECT DISTINCT c.record_id, c.seq, m.row_key, c.v
  FROM cells c JOIN muts m ON m.p = c.p AND m.o = c.o
  WHERE c.ns = 'crm' AND c.tbl = 'accounts' AND c.q = 'balance' AND c.op IN ('insert', 'update') AND c.seq IS NOT NULL
),
dels AS (
  SELECT row_key AS rk, seq FROM muts WHERE ns = 'crm' AND tbl = 'accounts' AND op = 'delete'
  UNION ALL
  SELECT old_key, seq FROM muts WHERE ns = 'crm' AND tbl = 'accounts' AND op = 'update' AND old_key <> row_key
),
r AS (
  SELECT a.*, lead(t) OVER (PARTITION BY row_key ORDER BY seq) AS next_t,
         (SELECT max(seq) FROM dels d WHERE d.rk = a.row_key AND d.seq <= a.seq) AS last_del,
         (SELECT arg_max(b.v, b.seq) FROM bal b WHERE b.row_key = a.row_key AND b.seq <= a.seq) AS bal_v,
         (SELECT max(b.seq) FROM bal b WHERE b.row_key = a.row_key AND b.seq <= a.seq) AS bal_seq
  FROM acc a
)
SELECT row_key, record_id, to_timestamp(t) AS valid_from, to_timestamp(next_t) AS valid_to,
       CASE WHEN bal_seq IS NOT NULL AND (last_del IS NULL OR bal_seq > last_del) THEN bal_v END AS balance
FROM r WHERE op IN ('insert', 'update')
"""

HEARTBEAT_GAPS = """
WITH t AS (
  SELECT DISTINCT instance, TRY_CAST("timestamp" AS BIGINT) AS t FROM change_records
  WHERE record_type = 'heartbeat' AND TRY_CAST("timestamp" AS BIGINT) IS NOT NULL
),
g AS (SELECT instance, t AS s, lead(t) OVER (PARTITION BY instance ORDER BY t) AS e FROM t),
gaps AS (SELECT instance, s, e, e - s AS gap FROM g WHERE e IS NOT NULL),
m AS (SELECT instance, quantile_disc(gap, 0.5) AS m FROM gaps GROUP BY instance)
SELECT instance, to_timestamp(s) AS gap_start, to_timestamp(e) AS gap_end, gap AS gap_s
FROM gaps JOIN m USING (instance) WHERE gap > 3 * m
"""


def _enc(col: str, kind: str) -> str:
    """DuckDB expression for the stored bytes of ``col`` of source type ``kind``."""
    be = f"lpad(to_hex(CAST({col} AS BIGINT)), 16, '0')"
    if kind == "bigint":
        return f"unhex({be})"
    if kind == "int":
        return f"unhex(right({be}, 8))"
    if kind == "tinyint":
        return f"unhex(right({be}, 4))"
    if kind == "smallint":
        return f"encode(CAST({col} AS VARCHAR))"
    if kind.startswith("decimal"):
        scale = int(kind.split(",")[1].rstrip(")"))
        u = f"CAST({col} * {10 ** scale} AS BIGINT)"
        widths = " ".join(
            f"WHEN {u} BETWEEN {-(1 << (8 * k - 1))} AND {(1 << (8 * k - 1)) - 1} THEN {2 * k}" for k in range(1, 8)
        )
        return f"unhex('{scale:08X}' || right({be.replace(col, f'{col} * {10 ** scale}')}, CASE {widths} ELSE 16 END))"
    if kind in ("double", "float"):
        return f"CAST(CAST({col} AS {kind.upper()}) AS BIT)::BLOB"
    if kind == "boolean":
        return f"CASE WHEN {col} THEN unhex('FF') WHEN NOT {col} THEN unhex('00') END"
    if kind == "date":
        return f"encode(strftime({col}, '%Y-%m-%d'))"
    if kind == "timestamp":
        return f"encode(regexp_replace(strftime({col}, '%Y-%m-%d %H:%M:%S.%f'), '0{{1,5}}$', ''))"
    if kind == "binary":
        return col
    return f"encode({col})"


ACCOUNT_COLUMNS = [
    ("account_id", "bigint"), ("account_code", "string"), ("display_name", "string"), ("region_code", "int"),
    ("tier", "tinyint"), ("priority", "smallint"), ("credit_limit", "decimal(12,2)"), ("balance", "double"),
    ("score", "float"), ("is_active", "boolean"), ("opened_on", "date"), ("updated_at", "timestamp"),
    ("avatar_hash", "binary"), ("note", "string"),
]
CONTACT_COLUMNS = [
    ("contact_no", "int"), ("account_id", "bigint"), ("full_name", "string"), ("email", "string"),
    ("phone", "string"), ("channel", "string"), ("created_at", "timestamp"), ("remark", "string"),
]
AUDIT_COLUMNS = [("actor", "string"), ("action", "string"), ("account_id", "bigint"), ("happened_at", "timestamp"), ("detail", "string")]


def _key(cols) -> str:
    return " || ".join(f"coalesce({_enc(c, k)}, ''::BLOB)" for c, k in cols)


def _prefixed_key(cols) -> str:
    parts = [
        f"CASE WHEN {c} IS NULL THEN unhex('FFFFFFFF') ELSE unhex(right(lpad(to_hex(octet_length({_enc(c, k)})), 16, '0'), 8)) || {_enc(c, k)} END"
        for c, k in cols
    ]
    return " || ".join(parts)


def _cells(table: str, cols, key_expr: str) -> str:
    unions = " UNION ALL ".join(
        f"SELECT {key_expr} AS row_key, '{c}' AS qualifier, {_enc(c, k)} AS value FROM {table}" for c, k in cols
    )
    return unions


ENCODE_COLUMNS = "SELECT account_id, " + ", ".join(f"{_enc(c, k)} AS {c}_b" for c, k in ACCOUNT_COLUMNS) + " FROM crm_accounts"

ROWS_TO_CELLS = " UNION ALL ".join(
    f"SELECT account_id, 'properties' AS family, '{c}' AS qualifier, {_enc(c, k)} AS value FROM crm_accounts"
    for c, k in ACCOUNT_COLUMNS
)

SNAPSHOT_ROW_KEY = f"SELECT contact_no, account_id, {_key(CONTACT_COLUMNS[:2])} AS row_key FROM crm_contacts"

KEYLESS_ROW_KEY = f"SELECT {_key(AUDIT_COLUMNS)} AS row_key, count(*) AS n_rows FROM crm_audit_trail GROUP BY 1"

LENGTH_PREFIXED_ROW_KEY = f"SELECT {_prefixed_key(AUDIT_COLUMNS)} AS row_key, count(*) AS n_rows FROM crm_audit_trail GROUP BY 1"

ROW_KEY_COLLISIONS = f"""
SELECT {_key(AUDIT_COLUMNS)} AS row_key, count(*) AS n_distinct
FROM (SELECT DISTINCT * FROM crm_audit_trail) GROUP BY 1 HAVING count(*) >= 2
"""

SNAPSHOT_COUNT_CHECK = f"""
SELECT 'crm' AS namespace, 'accounts' AS table_name, count(*) AS n_source, count(DISTINCT {_key(ACCOUNT_COLUMNS[:1])}) AS n_target,
       count(*) - count(DISTINCT {_key(ACCOUNT_COLUMNS[:1])}) AS n_collapsed FROM crm_accounts
UNION ALL
SELECT 'crm', 'contacts', count(*), count(DISTINCT {_key(CONTACT_COLUMNS[:2])}),
       count(*) - count(DISTINCT {_key(CONTACT_COLUMNS[:2])}) FROM crm_contacts
UNION ALL
SELECT 'crm', 'audit_trail', count(*), count(DISTINCT {_key(AUDIT_COLUMNS)}),
       count(*) - count(DISTINCT {_key(AUDIT_COLUMNS)}) FROM crm_audit_trail
"""

RECONCILE_SOURCE_VS_REPLICA = f"""
WITH src AS (
  SELECT * FROM ({_cells("crm_accounts", ACCOUNT_COLUMNS, _enc("account_id", "bigint"))}) WHERE value IS NOT NULL
),
rep AS ({KEYED_SCAN}),
both_sides AS (
  SELECT coalesce(s.row_key, r.row_key) AS row_key, s.value AS sv, r.value AS rv, s.qualifier IS NOT NULL AS in_s,
         r.qualifier IS NOT NULL AS in_r
  FROM src s FULL OUTER JOIN rep r ON s.row_key = r.row_key AND s.qualifier = r.qualifier
),
per_row AS (
  SELECT row_key, count(*) FILTER (WHERE in_s) AS n_s, count(*) FILTER (WHERE in_r) AS n_r,
         count(*) FILTER (WHERE NOT in_s OR NOT in_r OR sv IS DISTINCT FROM rv) AS n_diff
  FROM both_sides GROUP BY row_key
)
SELECT row_key,
       CASE WHEN octet_length(row_key) = 8 THEN CAST(('0x' || hex(row_key)) AS UBIGINT)::BIGINT END AS account_id,
       CASE WHEN n_r = 0 THEN 'missing' WHEN n_s = 0 THEN 'extra' ELSE 'differs' END AS status,
       CAST(n_diff AS INTEGER) AS n_diff
FROM per_row WHERE n_diff > 0
"""

_LIVE_ALL = """
live_all AS (
  WITH c AS (
    SELECT lower(namespace) AS ns, lower(table_name) AS tbl, row_key, family, qualifier, cell_ts, cell_type, value
    FROM replica_cells
  ),
  dc AS (SELECT ns, tbl, row_key, family, qualifier, max(cell_ts) AS t FROM c WHERE cell_type = 'DeleteColumn' GROUP BY ALL),
  df AS (SELECT ns, tbl, row_key, family, max(cell_ts) AS t FROM c WHERE cell_type = 'DeleteFamily' GROUP BY ALL),
  unmasked AS (
    SELECT c.* FROM c
    LEFT JOIN dc ON dc.ns = c.ns AND dc.tbl = c.tbl AND dc.row_key = c.row_key AND dc.family = c.family AND dc.qualifier = c.qualifier
    LEFT JOIN df ON df.ns = c.ns AND df.tbl = c.tbl AND df.row_key = c.row_key AND df.family = c.family
    WHERE c.cell_type = 'Put' AND (dc.t IS NULL OR dc.t < c.cell_ts) AND (df.t IS NULL OR df.t < c.cell_ts)
  )
  SELECT ns, tbl, row_key, family, qualifier, arg_max_null(value, cell_ts) AS value FROM unmasked GROUP BY ALL
)
"""

KEYED_MULTI_GET = (
    "WITH "
    + _LIVE_ALL
    + """
SELECT r.request_id, r.key_pos, l.qualifier IS NOT NULL AS found, l.qualifier, l.value
FROM lookup_requests r
LEFT JOIN live_all l ON l.ns = lower(r.namespace) AND l.tbl = lower(r.table_name) AND l.row_key = r.row_key
"""
)

KEYED_DELETE = f"""
WITH {_FIELDS}, {_LIVE_ALL}
SELECT row_key, qualifier, value FROM live_all
WHERE ns = 'crm' AND tbl = 'legacyimport'
  AND row_key NOT IN (SELECT row_key FROM muts WHERE ns = 'crm' AND tbl = 'legacyimport' AND op = 'delete')
"""

KEYED_UPSERT = f"""
WITH {_FIELDS}, {_LIVE_ALL},
puts AS (
  SELECT m.row_key, c.q AS qualifier, arg_max_null(c.v, c.seq) AS value
  FROM cells c JOIN muts m ON m.p = c.p AND m.o = c.o
  WHERE m.ns = 'crm' AND m.tbl = 'legacyimport' AND m.op IN ('insert', 'update')
  GROUP BY ALL
),
state AS (SELECT row_key, qualifier, value FROM live_all WHERE ns = 'crm' AND tbl = 'legacyimport')
SELECT * FROM puts
UNION ALL
SELECT s.* FROM state s WHERE NOT EXISTS (SELECT 1 FROM puts p WHERE p.row_key = s.row_key AND p.qualifier = s.qualifier)
"""

VALIDATE_CHANGE_RECORDS = """
WITH r AS (
  SELECT DISTINCT kafka_partition, kafka_offset, record_id, record_type, db, table_name, "primary", fields
  FROM change_records
),
x AS (
  SELECT *, coalesce(regexp_matches("primary", '\\S'), false) AS named,
         list_transform(fields, lambda f: lower(f.fieldname)) AS names
  FROM r
),
y AS (
  SELECT *, coalesce(list_max(list_transform(list_distinct(names), lambda n: len(list_filter(names, lambda m: m = n)))), 0) AS most
  FROM x
),
checks AS (
  SELECT kafka_partition, kafka_offset, record_id, list_sort(list_filter([
      CASE WHEN lower(record_type) IN ('insert', 'update', 'delete') AND record_type NOT IN ('insert', 'update', 'delete') THEN 'type_case' END,
      CASE WHEN db IS NULL THEN 'null_db' END,
      CASE WHEN table_name IS NULL THEN 'null_table' END,
      CASE WHEN fields IS NULL THEN 'null_fields' END,
      CASE WHEN "primary" IS NOT NULL AND NOT named THEN 'blank_primary' END,
      CASE WHEN named AND fields IS NOT NULL AND NOT coalesce(list_bool_or(list_transform(fields, lambda f: coalesce(f.isPrimary, false))), false) THEN 'no_key_field' END,
      CASE WHEN most > (CASE WHEN record_type = 'update' THEN 2 ELSE 1 END) THEN 'repeated_field' END,
      CASE WHEN record_type = 'update' AND len(fields) % 2 = 1 THEN 'odd_update' END
  ], lambda c: c IS NOT NULL)) AS issues
  FROM y
)
SELECT * FROM checks WHERE len(issues) > 0
"""

SCHEMA_DRIFT_REPORT = """
WITH r AS (
  SELECT * FROM change_records
  WHERE record_type IN ('insert', 'update', 'delete') AND db IS NOT NULL AND table_name IS NOT NULL AND fields IS NOT NULL
),
f AS (
  SELECT lower(db) AS ns, lower(table_name) AS tbl, record_id, to_timestamp(TRY_CAST("timestamp" AS BIGINT)) AS t,
         unnest(fields) AS fld
  FROM r
),
g AS (SELECT ns, tbl, record_id, t, lower(fld.fieldname) AS col, lower(fld.type) AS typ FROM f),
cat AS (
  SELECT lower(table_schema) AS ns, lower(table_name) AS tbl, lower(column_name) AS col, lower(data_type) AS dt
  FROM src_catalog_columns
),
tabs AS (SELECT DISTINCT ns, tbl FROM cat),
j AS (
  SELECT g.*, t2.ns IS NOT NULL AS known, c.dt FROM g
  LEFT JOIN tabs t2 ON t2.ns = g.ns AND t2.tbl = g.tbl
  LEFT JOIN cat c ON c.ns = g.ns AND c.tbl = g.tbl AND c.col = g.col
),
iss AS (
  SELECT *, CASE WHEN NOT known THEN 'unknown_table' WHEN dt IS NULL THEN 'unknown_column'
                 WHEN typ IS DISTINCT FROM dt THEN 'type_mismatch' END AS issue
  FROM j
)
SELECT ns AS namespace, tbl AS table_name, col AS column_name, issue, count(DISTINCT record_id) AS n_records,
       min(t) AS first_seen
FROM iss WHERE issue IS NOT NULL GROUP BY ALL
"""

UPDATE_IMAGE = """
WITH r AS (
  SELECT DISTINCT kafka_partition, kafka_offset, record_type, fields FROM change_records
  WHERE record_type IN ('insert', 'update', 'delete') AND fields IS NOT NULL
),
imgs AS (SELECT *, unnest([0, 1]) AS image FROM r)
SELECT kafka_partition, kafka_offset, image,
       CASE WHEN record_type = 'update' THEN list_filter(fields, lambda f, i: (i - 1) % 2 = image) ELSE fields END AS fields
FROM imgs
"""

CHANGE_VALUES_AS_TEXT = """
WITH r AS (SELECT DISTINCT kafka_partition, kafka_offset, record_id, fields FROM change_records WHERE fields IS NOT NULL),
f AS (SELECT kafka_partition, kafka_offset, record_id, unnest(fields) AS fld, generate_subscripts(fields, 1) - 1 AS pos FROM r)
SELECT kafka_partition, kafka_offset, CAST(pos AS INTEGER) AS pos, record_id, fld.fieldname AS fieldname,
       fld.encoding AS encoding,
       CASE WHEN lower(fld.encoding) IN ('utf8', 'utf8mb4') THEN TRY(decode(fld.value)) ELSE lower(hex(fld.value)) END AS text
FROM f
"""

TABLE_KEY_SPECS = f"""
WITH j AS ({CATALOG_JOIN}),
g AS (
  SELECT table_schema AS db, table_name,
         coalesce(list_sort(list({{'pos': ordinal_position, 'name': column_name, 'type': data_type}})
                  FILTER (WHERE column_name IS NOT NULL)), []) AS keys
  FROM j GROUP BY ALL
)
SELECT db, table_name, keys,
       CASE WHEN lower(keys[1].type) IN ('int', 'bigint') THEN keys[1].name END AS split_column,
       len(keys) = 0 AS keyless
FROM g
"""

_ACCOUNT_CELLS = " UNION ALL ".join(
    f"SELECT {_enc('account_id', 'bigint')} AS row_key, '{c}' AS qualifier, {_enc(c, k)} AS value FROM crm_accounts"
    for c, k in ACCOUNT_COLUMNS
)

SNAPSHOT_FULL_REFRESH = f"SELECT row_key, 'properties' AS family, qualifier, value FROM ({_ACCOUNT_CELLS})"

SNAPSHOT_ONTO_EXISTING_TARGET = f"""
WITH snap AS ({_ACCOUNT_CELLS}),
live AS ({KEYED_SCAN})
SELECT row_key, qualifier, value FROM snap
UNION ALL
SELECT l.row_key, l.qualifier, l.value FROM live l
WHERE NOT EXISTS (SELECT 1 FROM snap s WHERE s.row_key = l.row_key AND s.qualifier = l.qualifier)
"""

SNAPSHOT_WRITE = "SELECT row_key, 'properties' AS family, qualifier, value FROM (" + " UNION ALL ".join(
    f"SELECT DISTINCT {_key(CONTACT_COLUMNS[:2])} AS row_key, '{c}' AS qualifier, {_enc(c, k)} AS value FROM crm_contacts"
    for c, k in CONTACT_COLUMNS
) + ")"


def _table_cells(ns: str, tbl: str, table: str, cols, key_cols) -> str:
    return " UNION ALL ".join(
        f"SELECT '{ns}' AS namespace, '{tbl}' AS table_name, {_key(key_cols)} AS row_key, '{c}' AS qualifier, "
        f"{_enc(c, k)} AS value FROM {table}"
        for c, k in cols
    )


SNAPSHOT_SYNC = f"""
WITH cells AS (
  {_table_cells('crm', 'accounts', 'crm_accounts', ACCOUNT_COLUMNS, ACCOUNT_COLUMNS[:1])}
  UNION ALL {_table_cells('crm', 'contacts', 'crm_contacts', CONTACT_COLUMNS, CONTACT_COLUMNS[:2])}
  UNION ALL {_table_cells('crm', 'audit_trail', 'crm_audit_trail', AUDIT_COLUMNS, AUDIT_COLUMNS)}
)
SELECT namespace, table_name, row_key, 'properties' AS family, qualifier, max(value) AS value
FROM cells GROUP BY namespace, table_name, row_key, qualifier
"""

RETYPE_CHANGE_CELLS = f"""
WITH {_FIELDS},
acc AS (
  SELECT c.p, c.o, c.q, c.v,
         (SELECT TRY_CAST(TRY(decode(k.v)) AS BIGINT) FROM (
            SELECT any_value(c2.v) AS v FROM cells c2 WHERE c2.p = c.p AND c2.o = c.o AND c2.q = 'account_id') k) AS acct
  FROM cells c JOIN muts m ON m.p = c.p AND m.o = c.o
  WHERE c.ns = 'crm' AND c.tbl = 'accounts'
),
typed AS (
  SELECT p, o, q, v, acct,
         CASE q
""" + "\n".join(
    f"           WHEN '{c}' THEN {_enc(_ACCOUNT_PARSE[c].replace('(v)', '(acc.v)').replace(' v ', ' acc.v ').replace('(v ', '(acc.v '), k)}"
    for c, k in ACCOUNT_COLUMNS
) + """
         END AS tv,
         CASE q
""" + "\n".join(
    f"           WHEN '{c}' THEN ({_ACCOUNT_PARSE[c].replace('(v)', '(acc.v)').replace(' v ', ' acc.v ').replace('(v ', '(acc.v ')}) IS NOT NULL"
    + ("" if k == "string" else " OR octet_length(acc.v) = 0")
    for c, k in ACCOUNT_COLUMNS
) + """
           ELSE false
         END AS ok
  FROM acc
)
SELECT p AS kafka_partition, o AS kafka_offset, """ + _enc("acct", "bigint") + """ AS row_key, q AS qualifier,
       CASE WHEN ok THEN tv ELSE v END AS value, ok AS typed
FROM typed
"""

# a job whose result is, by design, another job's result
INCREMENTAL_STATE_MERGE = APPLY_CHANGES

PROVISION_TARGETS = """
SELECT DISTINCT lower(db) AS namespace, lower(table_name) AS table_name, 'properties' AS family
FROM change_records
WHERE record_type IN ('insert', 'update', 'delete') AND db IS NOT NULL AND table_name IS NOT NULL
"""


def _signed(blob: str, nbytes: int, sql_type: str) -> str:
    u = f"('0x' || hex({blob}))::UBIGINT"
    half, full = 1 << (8 * nbytes - 1), 1 << (8 * nbytes)
    return (
        f"CASE WHEN octet_length({blob}) = {nbytes} THEN CAST(CASE WHEN {u} >= {half} "
        f"THEN CAST({u} AS HUGEINT) - {full} ELSE CAST({u} AS HUGEINT) END AS {sql_type}) END"
    )


DECODE_CELLS = f"""
WITH live AS ({KEYED_SCAN}),
p AS (
  SELECT row_key,
         max(value) FILTER (WHERE qualifier = 'account_code') AS ac,
         max(value) FILTER (WHERE qualifier = 'display_name') AS dn,
         max(value) FILTER (WHERE qualifier = 'region_code') AS rc,
         max(value) FILTER (WHERE qualifier = 'balance') AS bal,
         max(value) FILTER (WHERE qualifier = 'is_active') AS ia,
         max(value) FILTER (WHERE qualifier = 'updated_at') AS ua,
         max(value) FILTER (WHERE qualifier = 'note') AS nt
  FROM live GROUP BY row_key
)
SELECT row_key, {_signed("row_key", 8, "BIGINT")} AS account_id, TRY(decode(ac)) AS account_code,
       TRY(decode(dn)) AS display_name, {_signed("rc", 4, "INTEGER")} AS region_code,
       CASE WHEN octet_length(bal) = 8 THEN CAST(CAST(bal AS BIT) AS DOUBLE) END AS balance,
       CASE WHEN ia = unhex('FF') THEN true WHEN ia = unhex('00') THEN false END AS is_active,
       TRY_CAST(TRY(decode(ua)) || '+00' AS TIMESTAMPTZ) AS updated_at,
       TRY(decode(nt)) AS note
FROM p
"""



KEY_RENAME_CHAINS = f"""
WITH RECURSIVE
edges AS (
  SELECT namespace AS ns, table_name AS tbl, old_key AS k, new_key AS nk, TRY_CAST(record_id AS BIGINT) AS seq, record_id
  FROM ({KEY_CHANGE_UPDATES}) WHERE TRY_CAST(record_id AS BIGINT) IS NOT NULL
),
walk(ns, tbl, start_key, k, seq, hops, rid) AS (
  SELECT ns, tbl, k, arg_min(nk, seq), min(seq), 1, arg_min(record_id, seq) FROM edges GROUP BY ns, tbl, k
  UNION ALL
  SELECT w.ns, w.tbl, w.start_key, e.nk, e.seq, w.hops + 1, e.record_id
  FROM walk w JOIN edges e ON e.ns = w.ns AND e.tbl = w.tbl AND e.k = w.k
  WHERE e.seq = (SELECT min(e2.seq) FROM edges e2 WHERE e2.ns = w.ns AND e2.tbl = w.tbl AND e2.k = w.k AND e2.seq > w.seq)
)
SELECT ns AS namespace, tbl AS table_name, start_key, arg_max(k, hops) AS final_key,
       CAST(max(hops) AS INTEGER) AS hops, arg_max(rid, hops) AS last_record_id
FROM walk GROUP BY ns, tbl, start_key
"""

REPLICA_STATE = _typed_state("crm", "accounts", [("account_id", "bigint")], _ACCOUNT_PARSE, "crm_accounts")

# crm.contacts, keyed by (contact_no, account_id), after its snapshot and changes
CONTACTS_STATE = _typed_state(
    "crm",
    "contacts",
    [("contact_no", "int"), ("account_id", "bigint")],
    {
        "contact_no": "TRY_CAST(TRY(decode(v)) AS INTEGER)",
        "account_id": "TRY_CAST(TRY(decode(v)) AS BIGINT)",
        "full_name": "TRY(decode(v))",
        "email": "TRY(decode(v))",
        "phone": "TRY(decode(v))",
        "channel": "TRY(decode(v))",
        "created_at": "TRY_CAST(TRY(decode(v)) || '+00' AS TIMESTAMPTZ)",
        "remark": "TRY(decode(v))",
    },
    "crm_contacts",
)

# billing.invoices from decoded change messages registered as change_records
ORPHANED_CONTACTS = f"""
WITH {_FIELDS},
ids AS (
  SELECT seq, op, ts, image, arg_max(TRY_CAST(TRY(decode(fld.value)) AS BIGINT), i) AS id
  FROM img WHERE ns = 'crm' AND tbl = 'accounts' AND lower(fld.fieldname) = 'account_id' AND seq IS NOT NULL
  GROUP BY seq, op, ts, image
),
removals AS (
  SELECT id, seq, ts, CAST(NULL AS BIGINT) AS moved_to FROM ids WHERE op = 'delete'
  UNION ALL
  SELECT o.id, o.seq, o.ts, n.id FROM ids o JOIN ids n ON n.seq = o.seq AND n.image = 0
  WHERE o.op = 'update' AND o.image = 1 AND o.id <> n.id
),
last AS (SELECT * FROM removals QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT c.contact_no, c.account_id, to_timestamp(TRY_CAST(last.ts AS BIGINT)) AS removed_at, last.moved_to
FROM ({CONTACTS_STATE}) c LEFT JOIN last ON last.id = c.account_id
WHERE c.account_id NOT IN (SELECT account_id FROM ({REPLICA_STATE}))
"""

INVOICE_STATE_FROM_DECODED = _typed_state(
    "billing",
    "invoices",
    [("invoice_id", "bigint")],
    {
        "invoice_id": "TRY_CAST(TRY(decode(v)) AS BIGINT)",
        "account_id": "TRY_CAST(TRY(decode(v)) AS BIGINT)",
        "amount": "TRY_CAST(TRY(decode(v)) AS DECIMAL(14, 2))",
        "currency": "TRY(decode(v))",
        "status": "TRY(decode(v))",
        "issued_at": "TRY_CAST(TRY(decode(v)) || '+00' AS TIMESTAMPTZ)",
    },
    None,
)



QUERIES = {
    "decode_cells": DECODE_CELLS,
    "key_rename_chains": KEY_RENAME_CHAINS,
    "incremental_state_merge": INCREMENTAL_STATE_MERGE,
    "provision_targets": PROVISION_TARGETS,
    "retype_change_cells": RETYPE_CHANGE_CELLS,
    "snapshot_full_refresh": SNAPSHOT_FULL_REFRESH,
    "snapshot_onto_existing_target": SNAPSHOT_ONTO_EXISTING_TARGET,
    "snapshot_write": SNAPSHOT_WRITE,
    "snapshot_sync": SNAPSHOT_SYNC,
    "update_image": UPDATE_IMAGE,
    "change_values_as_text": CHANGE_VALUES_AS_TEXT,
    "table_key_specs": TABLE_KEY_SPECS,
    "keyed_multi_get": KEYED_MULTI_GET,
    "keyed_delete": KEYED_DELETE,
    "keyed_upsert": KEYED_UPSERT,
    "validate_change_records": VALIDATE_CHANGE_RECORDS,
    "schema_drift_report": SCHEMA_DRIFT_REPORT,
    "encode_columns": ENCODE_COLUMNS,
    "rows_to_cells": ROWS_TO_CELLS,
    "snapshot_row_key": SNAPSHOT_ROW_KEY,
    "keyless_row_key": KEYLESS_ROW_KEY,
    "length_prefixed_row_key": LENGTH_PREFIXED_ROW_KEY,
    "row_key_collisions": ROW_KEY_COLLISIONS,
    "snapshot_count_check": SNAPSHOT_COUNT_CHECK,
    "reconcile_source_vs_replica": RECONCILE_SOURCE_VS_REPLICA,
    "change_history_intervals": CHANGE_HISTORY_INTERVALS,
    "heartbeat_gaps": HEARTBEAT_GAPS,
    "apply_changes": APPLY_CHANGES,
    "replica_state_as_of": REPLICA_STATE_AS_OF,
    "compact_mutation_log": COMPACT_MUTATION_LOG,
    "changes_to_mutations": CHANGES_TO_MUTATIONS,
    "change_row_key": CHANGE_ROW_KEY,
    "route_changes": ROUTE_CHANGES,
    "key_change_updates": KEY_CHANGE_UPDATES,
    "hot_key_report": HOT_KEY_REPORT,
    "row_history": ROW_HISTORY,
    "changed_keys_between": CHANGED_KEYS_BETWEEN,
    "filter_change_types": FILTER_CHANGE_TYPES,
    "filter_change_tables": FILTER_CHANGE_TABLES,
    "dedupe_redelivered_changes": DEDUPE_REDELIVERED_CHANGES,
    "late_change_report": LATE_CHANGE_REPORT,
    "keyed_scan": KEYED_SCAN,
    "keyed_range_scan": KEYED_RANGE_SCAN,
    "keyed_get": KEYED_GET,
    "catalog_tables": CATALOG_TABLES,
    "catalog_primary_keys": CATALOG_PRIMARY_KEYS,
    "catalog_join": CATALOG_JOIN,
    "consumer_lag": CONSUMER_LAG,
}
