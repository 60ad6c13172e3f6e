from lodestar.session import checkpoint_root, new_work_dir
from lodestar.sources.tables import spread, stream_glob


def test_spread_only_on_request(spark):
    one = spark.range(0, 1000, numPartitions=1)
    spread_out = spread(one, partitions=4)
    assert spread_out.rdd.getNumPartitions() == 4
    assert sorted(r.id for r in spread_out.collect()) == list(range(1000))
    assert spread(one) is one


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    first, second = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert first.startswith(root + "/") and second.startswith(root + "/") and first != second


def test_stream_glob_names_one_path():
    assert stream_glob("s3a://bucket/tables/bus.parquet") == "s3a://bucket/tables/{bus.parquet}"
    assert stream_glob("bus.parquet") == "{bus.parquet}"
