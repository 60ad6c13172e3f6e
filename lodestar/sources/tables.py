"""Named tables in a folder: ``{folder}/{name}.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    """The location of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named Parquet table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def stream_glob(path: str) -> str:
    """A glob naming exactly ``path``.

    The file stream source accepts a folder or a glob; a glob lets it follow a
    single file as well as a landing folder of files.
    """
    head, _, tail = path.rstrip("/").rpartition("/")
    return f"{head}/{{{tail}}}" if head else f"{{{tail}}}"


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal rows over ``partitions`` tasks; unchanged without a number.

    For CPU-heavy work on input that is known to arrive in a few large splits. Rows are
    hash-partitioned on their position in the scan, which is stable when a task is retried.
    """
    return df.repartition(partitions, F.monotonically_increasing_id()) if partitions else df


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames named by keyword, e.g. ``{orders}`` in ``query``.

    The names are bound for this query only; no session-wide view is left behind.
    """
    return spark.sql(query, **tables)
