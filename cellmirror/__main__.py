"""Run one job over a folder of landed tables and write its result.

    spark-submit --py-files cellmirror.zip cellmirror/__main__.py replica_state /data/landing /data/out/replica_state

The result is written as Parquet (or ``--format``); ``--mode`` decides what
happens when the output exists.  Jobs that write tables of their own
(snapshots, compacted states) put them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cellmirror.plans import catalog, changes, erasure, invoices, keyed, keyless, replica, snapshot, topic
from cellmirror.session import RECOMMENDED_CONF

JOBS = {
    "replica_state": replica.replica_state,
    "replica_state_all_tables": replica.replica_state_all_tables,
    "snapshot_sync": snapshot.snapshot_sync_job,
    "snapshot_write": snapshot.snapshot_write,
    "snapshot_full_refresh": snapshot.snapshot_full_refresh,
    "snapshot_onto_existing_target": snapshot.snapshot_onto_existing_target,
    "snapshot_count_check": snapshot.snapshot_count_check,
    "encode_columns": snapshot.encode_columns,
    "rows_to_cells": snapshot.rows_to_cells,
    "snapshot_row_key": snapshot.snapshot_row_key,
    "keyless_row_key": snapshot.keyless_row_key,
    "length_prefixed_row_key": snapshot.length_prefixed_row_key,
    "row_key_collisions": snapshot.row_key_collisions,
    "decode_cells": snapshot.decode_cells,
    "reconcile_source_vs_replica": snapshot.reconcile_source_vs_replica,
    "catalog_tables": catalog.catalog_tables,
    "catalog_primary_keys": catalog.catalog_primary_keys,
    "catalog_join": catalog.catalog_join,
    "table_key_specs": catalog.table_key_specs,
    "keyed_scan": keyed.keyed_scan,
    "keyed_range_scan": keyed.keyed_range_scan,
    "keyed_get": keyed.keyed_get,
    "keyed_multi_get": keyed.keyed_multi_get,
    "keyed_upsert": keyed.keyed_upsert,
    "keyed_delete": keyed.keyed_delete,
    "filter_change_types": changes.filter_change_types,
    "filter_change_tables": changes.filter_change_tables,
    "update_image": changes.update_image,
    "change_row_key": changes.change_row_key,
    "changes_to_mutations": changes.changes_to_mutations,
    "route_changes": changes.route_changes,
    "key_change_updates": changes.key_change_updates,
    "key_rename_chains": changes.key_rename_chains,
    "dedupe_redelivered_changes": changes.dedupe_redelivered_changes,
    "validate_change_records": changes.validate_change_records,
    "change_values_as_text": changes.change_values_as_text,
    "apply_changes": changes.apply_changes,
    "replica_state_as_of": changes.replica_state_as_of,
    "changed_keys_between": changes.changed_keys_between,
    "compact_mutation_log": changes.compact_mutation_log,
    "incremental_state_merge": changes.incremental_state_merge,
    "row_history": changes.row_history,
    "change_history_intervals": changes.change_history_intervals,
    "late_change_report": changes.late_change_report,
    "replication_lag_quantiles": changes.replication_lag_quantiles,
    "hot_key_report": changes.hot_key_report,
    "distinct_changed_keys_estimate": changes.distinct_changed_keys_estimate,
    "heartbeat_gaps": changes.heartbeat_gaps,
    "schema_drift_report": changes.schema_drift_report,
    "retype_change_cells": changes.retype_change_cells,
    "provision_targets": changes.provision_targets,
    "compaction_savings": changes.compaction_savings,
    "decode_changes": topic.decode_changes,
    "encode_changes": topic.encode_changes,
    "quarantine_bad_messages": topic.quarantine_bad_messages,
    "change_sync_resume": topic.change_sync_resume,
    "consumer_lag": topic.consumer_lag,
    "invoice_state": topic.invoice_state,
    "change_sync_audit": topic.change_sync_audit,
    "orphaned_contacts": replica.orphaned_contacts,
    "replica_repair": snapshot.replica_repair,
    "audit_trail_state": keyless.audit_trail_state,
    "live_replica_check": invoices.live_replica_check,
    "invoice_accounts_at_issue": invoices.invoice_accounts_at_issue,
    "erase_deleted_accounts": erasure.erase_deleted_accounts,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cellmirror", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder of landed tables, one <name>.parquet each")
    parser.add_argument("output", help="where to write the job's result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append", "ignore"])
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession()
    if spark is None:
        # settings apply to a session this command starts, not to one it joins
        builder = SparkSession.builder.appName(f"cellmirror-{args.job}").config("spark.ui.enabled", str(args.ui).lower())
        for key, value in RECOMMENDED_CONF.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
    JOBS[args.job](spark, args.folder).write.format(args.format).mode(args.mode).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
