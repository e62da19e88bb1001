"""Physical plan properties the jobs rely on at scale."""

import re

from cellmirror.plans import catalog, changes, keyed


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def _hash_exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


def test_fold_shuffles_twice_on_reduced_rows(spark, data_dir):
    plan = _plan(changes.apply_changes(spark, str(data_dir / "sf0.01")))
    assert _hash_exchanges(plan) == 2
    # the first shuffle carries partial aggregates, not raw events
    assert re.search(r"Exchange hashpartitioning\(namespace, table_name, row_key, qualifier.*\n.*partial_max", plan)


def test_change_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(changes.apply_changes(spark, str(data_dir / "sf0.01")))
    read = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    for unused in ("checkpoint", "instance", "broker_ts", "kafka_offset", "record_recording"):
        assert unused not in read


def test_key_predicates_reach_the_scan(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    get_plan = _plan(keyed.keyed_get(spark, folder))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(row_key", get_plan)
    range_plan = _plan(keyed.keyed_range_scan(spark, folder))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", range_plan).group(1)
    assert "GreaterThanOrEqual(row_key" in pushed and "LessThan(row_key" in pushed


def test_catalog_join_is_broadcast(spark, data_dir):
    plan = _plan(catalog.catalog_join(spark, str(data_dir / "sf0.01")))
    assert "BroadcastHashJoin" in plan and _hash_exchanges(plan) == 0
