from flowguard.session import new_run_dir, shared_dir


def test_work_goes_under_the_sessions_checkpoint_folder(spark):
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert shared_dir(spark) == base.rstrip("/")
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b and a.startswith(base.rstrip("/") + "/x-")
