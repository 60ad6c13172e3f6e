"""Mixing sources to target weights by repeating or thinning their documents.

Only column expressions are used. The words of each source are summed first; a source's target
divided by its words is the rate at which its documents repeat. A document is taken floor(rate)
times, and once more with a probability equal to the remaining fraction, drawn from a hash of the
document, so that every run takes the same copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """The number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: float) -> DataFrame:
    """Each source's words and target, from rows of ``source`` and ``size``.

    Sources in code point order, NULL last, take the weights in turn. Together the targets make up all
    words. None exceeds ``most_repeats`` times its source's words; what is cut off goes to the others
    by weight. So targets are min(cap, level x weight) for one common level. The windows below run over
    one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("__room", "__place")
    everything = Window.partitionBy()
    turn = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("__place", F.row_number().over(ordered))
        .withColumn("__weight", F.get(turn, (F.col("__place") - 1) % len(weights)))
        .withColumn("__cap", F.col("source_size") * float(most_repeats))
        .withColumn("__room", F.col("__cap") / F.col("__weight"))
    )
    capped_before = F.coalesce(F.sum("__cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("__weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - capped_before) / weight_left
    sources = sources.withColumn("__level", level)
    # The first source, by room, that can hold its share sets the level for it and all after it.
    holds = F.when(F.col("__level") <= F.col("__room"), F.struct("__room", "__place", "__level"))
    return sources.withColumn("__holds", F.min(holds).over(everything)).select(
        "source",
        "source_size",
        F.least("__cap", F.coalesce(F.col("__holds.__level") * F.col("__weight"), "__cap")).alias("target"),
    )


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: float = 3, seed: int = 0, id: str = "doc_id"
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to each document.

    ``docs`` has ``id``, ``text`` and ``source``. A NULL text has no words. Repeated rows get the same
    number of copies. Existing columns of these names are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    sizes = docs.select("source", word_count(F.col("text")).alias("size"))
    targets = written(source_targets(sizes, weights, most_repeats), "source-targets").withColumnRenamed("source", "__source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id, "text"), 11) * F.lit(2.0**-53)
    return (
        docs.withColumns({"size": word_count(F.col("text")), "__draw": draw})
        .join(targets, F.col("source").eqNullSafe(F.col("__source")))
        .withColumn("copies", (F.floor(rate) + (F.col("__draw") < rate - F.floor(rate)).cast("long")).cast("long"))
        .drop("__source", "__draw")
    )


def mix(docs: DataFrame, **plan) -> DataFrame:
    """The mixed corpus: each document as often as ``plan_mix`` says, with the columns of ``docs``."""
    copies = F.explode(F.expr("IF(copies > 0, sequence(1, copies), array())"))
    return plan_mix(docs, **plan).select(*docs.columns, copies.alias("__copy")).drop("__copy")
