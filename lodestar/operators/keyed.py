"""Dense row ids in a global order, without funnelling rows through one task.

``assign_row_ids`` numbers rows 0, 1, 2, ... in ascending order of key columns
that are unique together. Rows are range-partitioned on the key and sorted
within each partition, which gives every row its partition number and local
index. That numbered form is checkpointed to the session's checkpoint folder,
so the partition sizes and the rows they number come from the same materialized
partitions even if an executor is lost and work is recomputed. Partition sizes
(one row per partition, so bounded by the partition count) are turned into
offsets and joined back by broadcast. With a total order the numbering does not
depend on how the input was partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def assign_row_ids(df: DataFrame, order_by: list[Column | str], id_col: str = "id",
                   partitions: int | None = None) -> DataFrame:
    """Add ``id_col``: 0-based position of each row in ``order_by`` order.

    ``order_by`` must be unique per row (a total order); sort directions and null
    placement may be given as sort columns. Without ``partitions`` the range
    shuffle uses the session's shuffle partitions, coalesced by adaptive
    execution to the data's size.
    """
    spark = df.sparkSession
    order = [_as_col(c) for c in order_by]
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order)
    ranged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    ranged = ranged.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_part")
    cols = [c for c in df.columns]
    return numbered.select((F.col("_offset") + F.col("_local")).alias(id_col), *cols)
