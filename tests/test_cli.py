import os

from flowguard.cli import main

from conftest import DATA_DIR


def test_writes_a_job_result(spark, tmp_path):
    out = str(tmp_path / "ws")
    assert main(["window_summary", os.path.join(DATA_DIR, "sf0.01"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
