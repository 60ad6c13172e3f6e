"""Sparse-vector norms and cosine similarity.

Vectors are rows ``(id, features MAP<STRING, DOUBLE>)``; a NULL map has no
entries. Norms are row-local expressions over the map, so they need no shuffle
and travel with every exploded entry. Cosine of all pairs sharing a feature is
an equi-join of entries on the feature followed by a sum of products per pair.

A feature held by a large share of the vectors (a hot feature) would put all of
its pairs in one join task. Every feature whose frequency exceeds ``block_rows`` is
split into blocks of about ``block_rows`` vectors: each side
of the join is replicated once per block of the other side, so the pairs of a
hot feature are produced by many tasks, each owning one pair of blocks, and every
pair still appears exactly once per shared feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _measured(features: Column, result) -> Column:
    """``result(scale, norm)`` of a map: a power of two near its largest weight, and the norm of the map divided by it.

    Squares of scaled weights cannot overflow, and a power of two leaves every other digit as it is. As arguments of
    a lambda, both numbers are computed once for each vector. An empty or NULL map has the norm 0.
    """
    weights = F.map_values(features)
    largest = F.array_max(F.transform(weights, lambda w: F.abs(w)))
    scale = F.when(largest > 0, F.pow(F.lit(2.0), F.floor(F.log2(largest)))).otherwise(F.lit(1.0))

    def with_norm(scale: Column) -> Column:
        squares = F.aggregate(weights, F.lit(0.0), lambda total, w: total + (w / scale) * (w / scale))
        return result(scale, F.sqrt(F.coalesce(squares, F.lit(0.0))))

    return F.transform(F.array(scale), with_norm)[0]


def _scaled_norm(features: Column) -> Column:
    return _measured(features, lambda scale, norm: norm)


def norm_of(features: Column | str) -> Column:
    """Euclidean norm of a sparse vector map; 0 for an empty or NULL map."""
    features = F.col(features) if isinstance(features, str) else features
    return _measured(features, lambda scale, norm: scale * norm)


def vector_norms(vectors: DataFrame, id_col: str = "vec_id", features_col: str = "features") -> DataFrame:
    """``(id, norm)`` per vector, a row-local expression needing no shuffle."""
    return vectors.select(id_col, norm_of(features_col).alias("norm"))


def vector_entries(vectors: DataFrame, id_col: str = "vec_id", features_col: str = "features") -> DataFrame:
    """``(id, feature, weight, norm)`` per map entry, the vector scaled to weights near 1."""
    both = _measured(F.col(features_col), lambda scale, norm: F.struct(scale.alias("scale"), norm.alias("norm")))
    # Measured before the map is taken apart, so once for each vector.
    measured = vectors.select(F.col(id_col).alias("id"), both.alias("_m"), F.col(features_col).alias("_features"))
    entries = measured.select("id", "_m", F.explode("_features").alias("feature", "_weight"))
    return entries.select("id", "feature", (F.col("_weight") / F.col("_m.scale")).alias("weight"), F.col("_m.norm").alias("norm"))


def _hot_blocks(entries: DataFrame, block_rows: int) -> DataFrame:
    """``(feature, _blocks)`` for every feature with more than ``block_rows`` entries."""
    freq = entries.groupBy("feature").agg(F.count(F.lit(1)).alias("_df"))
    return freq.where(F.col("_df") > block_rows).select(
        "feature", F.ceil(F.col("_df") / F.lit(block_rows)).cast("int").alias("_blocks"))


def _pair_products(entries: DataFrame, block_rows: int) -> DataFrame:
    """``(left_id, right_id, feature, product, left_norm, right_norm)`` for each shared feature, left_id < right_id."""
    blocked = entries.join(_hot_blocks(entries, block_rows), "feature", "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    blocked = blocked.withColumn("_block", F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    left = blocked.select(
        "feature", F.col("_block").alias("_lb"), others.alias("_rb"),
        F.col("id").alias("left_id"), F.col("weight").alias("_lw"), F.col("norm").alias("left_norm"),
    )
    right = blocked.select(
        "feature", others.alias("_lb"), F.col("_block").alias("_rb"),
        F.col("id").alias("right_id"), F.col("weight").alias("_rw"), F.col("norm").alias("right_norm"),
    )
    pairs = left.join(right, ["feature", "_lb", "_rb"]).where(F.col("left_id") < F.col("right_id"))
    return pairs.select("left_id", "right_id", "feature", (F.col("_lw") * F.col("_rw")).alias("_product"), "left_norm",
                        "right_norm")


def cosine_pairs(vectors: DataFrame, id_col: str = "vec_id", features_col: str = "features",
                 block_rows: int = 2048, digits: int | None = None) -> DataFrame:
    """``(left_id, right_id, cosine)`` for every pair of vectors sharing a feature key.

    The cosine is the dot product over shared keys divided by both full norms,
    NULL when a norm is 0, clamped to [-1, 1] against rounding. Products are added in
    the order of their features, so every run gives the same digits; ``digits`` rounds them.
    """
    entries = vector_entries(vectors, id_col, features_col)
    products = _pair_products(entries, block_rows)
    shared = F.array_sort(F.collect_list(F.struct("feature", "_product")))
    sums = products.groupBy("left_id", "right_id").agg(
        F.aggregate(shared, F.lit(0.0), lambda total, x: total + x["_product"]).alias("_dot"), F.max("left_norm").alias("_ln"), F.max("right_norm").alias("_rn")
    )
    denom = F.col("_ln") * F.col("_rn")
    cosine = F.when(denom != 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_dot") / denom)))
    if digits is not None:
        cosine = F.round(cosine, digits)
    return sums.select("left_id", "right_id", cosine.alias("cosine"))


def cosine_with_pairs(left: DataFrame, right: DataFrame, pairs: DataFrame, id_col: str = "vec_id",
                      features_col: str = "features") -> DataFrame:
    """Cosine of explicitly requested ``(left_id, right_id)`` pairs; disjoint vectors give 0,
    a zero norm NULL."""
    le = vector_entries(left, id_col, features_col).select(
        F.col("id").alias("left_id"), "feature", F.col("weight").alias("_lw"))
    re = vector_entries(right, id_col, features_col).select(
        F.col("id").alias("right_id"), "feature", F.col("weight").alias("_rw"))
    wanted = pairs.select("left_id", "right_id").distinct()
    dots = (
        wanted.join(le, "left_id").join(re, ["right_id", "feature"])
        .groupBy("left_id", "right_id").agg(F.sum(F.col("_lw") * F.col("_rw")).alias("_dot"))
    )
    ln = left.select(F.col(id_col).alias("left_id"), _scaled_norm(F.col(features_col)).alias("_ln"))
    rn = right.select(F.col(id_col).alias("right_id"), _scaled_norm(F.col(features_col)).alias("_rn"))
    out = wanted.join(dots, ["left_id", "right_id"], "left").join(ln, "left_id", "left").join(rn, "right_id", "left")
    denom = F.col("_ln") * F.col("_rn")
    cosine = F.when(denom != 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.coalesce("_dot", F.lit(0.0)) / denom)))
    return out.select("left_id", "right_id", cosine.alias("cosine"))


def top_similar(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Per vector, its k most similar others: ``(vec_id, rank, other_id, cosine)``,
    cosine descending then other_id ascending; NULL cosines are not candidates."""
    scored = pairs.where(F.col("cosine").isNotNull())
    directions = F.array(
        F.struct(F.col("left_id").alias("vec_id"), F.col("right_id").alias("other_id")),
        F.struct(F.col("right_id").alias("vec_id"), F.col("left_id").alias("other_id")),
    )
    both = scored.select(F.explode(directions).alias("_d"), "cosine").select("_d.vec_id", "_d.other_id", "cosine")
    order = Window.partitionBy("vec_id").orderBy(F.col("cosine").desc(), F.col("other_id").asc())
    ranked = both.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("vec_id", "rank", "other_id", "cosine")
