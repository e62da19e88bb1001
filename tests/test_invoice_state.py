"""invoice_state against reference SQL run over the decoded topic."""

import shutil


from cellmirror.plans import topic
from cellmirror.plans.reference_sql import INVOICE_STATE_FROM_DECODED
from oracle import diff


def test_invoice_state_matches_reference_over_decoded_messages(spark, data_dir, tmp_path):
    folder = data_dir / "sf0.01"
    decoded = topic.decode_changes(spark, str(folder))
    staged = tmp_path / "decoded"
    staged.mkdir()
    decoded.write.parquet(str(staged / "change_records.parquet"))
    shutil.copy(folder / "src_catalog_columns.parquet", staged / "src_catalog_columns.parquet")
    got = topic.invoice_state(spark, str(folder))
    assert got.count() > 0
    spark_only, ref_only = diff(got, str(staged), INVOICE_STATE_FROM_DECODED)
    assert not spark_only and not ref_only, (list(spark_only)[:3], list(ref_only)[:3])
