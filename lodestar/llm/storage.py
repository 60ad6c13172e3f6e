"""Intermediate results on storage that every executor and a restarted driver can read."""

from __future__ import annotations

import gc
import time

from pyspark.sql import DataFrame, SparkSession

from lodestar.session import new_work_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Later jobs read the files instead of repeating the work, and a lost executor loses nothing.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs now.

    It deletes them once the garbage collector finds that nothing refers to them. A driver that makes
    little garbage would keep those of one pass over a corpus while the next pass writes its own.
    """
    gc.collect()
    time.sleep(1)  # events of the last job refer to its plan until all listeners have seen them
    spark.sparkContext._jvm.System.gc()
