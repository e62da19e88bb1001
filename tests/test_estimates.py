"""Approximate jobs against exact answers, within their stated error."""

import math

from pyspark.sql.types import StructType, _parse_datatype_string

from cellmirror.functions.envelope import ENVELOPE_TYPE
from cellmirror.plans import changes
from cellmirror.plans.reference_sql import _FIELDS
from oracle import duck_rows


def test_distinct_changed_keys_within_three_percent(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    _, exact = duck_rows(
        folder,
        f"WITH {_FIELDS} SELECT ns, tbl, count(DISTINCT record_id), count(DISTINCT row_key) FROM muts GROUP BY ALL",
    )
    got = {(r.namespace, r.table_name): (r.n_changes, r.est_keys) for r in changes.distinct_changed_keys_estimate(spark, folder).collect()}
    assert set(got) == {(ns, t) for ns, t, _, _ in exact}
    for ns, t, n_changes, n_keys in exact:
        assert got[(ns, t)][0] == n_changes
        assert abs(got[(ns, t)][1] - n_keys) <= 0.03 * n_keys


def test_record_ids_do_not_carry_estimators(spark, tmp_path):
    schema = StructType([*ENVELOPE_TYPE.fields, *_parse_datatype_string("kafka_partition int, kafka_offset long").fields])
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "change_records.parquet"))
    plan = changes.distinct_changed_keys_estimate(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate(keys=" in line]
    assert any("record_id" in line for line in grouped) and any("approx_count_distinct" in line for line in grouped)
    assert not any("record_id" in line and "approx_count_distinct" in line for line in grouped)


def test_lag_quantiles_within_rank_error(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    _, lags = duck_rows(
        folder,
        """
        SELECT lower(db), lower(table_name), list(epoch(broker_ts) - TRY_CAST("timestamp" AS BIGINT) ORDER BY 1)
        FROM (SELECT DISTINCT kafka_partition, kafka_offset, db, table_name, broker_ts, "timestamp" FROM change_records
              WHERE db IS NOT NULL AND table_name IS NOT NULL)
        GROUP BY ALL
        """,
    )
    got = {(r.namespace, r.table_name): r for r in changes.replication_lag_quantiles(spark, folder).collect()}
    for ns, t, values in lags:
        values = sorted(v for v in values if v is not None)
        n = len(values)
        row = got[(ns, t)]
        assert row.n_messages == n
        for q, value in ((0.5, row.p50_s), (0.95, row.p95_s), (0.99, row.p99_s)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - value) < 1e-6]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1
