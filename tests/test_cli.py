import pyarrow.parquet as pq

from cellmirror.__main__ import main


def test_cli_writes_a_job_result(spark, data_dir, tmp_path):
    out = tmp_path / "out"
    assert main(["catalog_tables", str(data_dir / "sf0.001"), str(out)]) == 0
    assert pq.read_table(str(out)).num_rows == spark.read.parquet(str(out)).count() > 0
