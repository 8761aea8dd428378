from starforge.session import Workspace


def test_bucketed_table_has_one_file_per_bucket(spark):
    ws = Workspace(spark, label="t_buckets")
    ws.save_bucketed("t", spark.range(0, 1000, 1, 9).withColumnRenamed("id", "k"), "k", 4)
    assert len(spark.read.parquet(ws.path("t")).inputFiles()) == 4
