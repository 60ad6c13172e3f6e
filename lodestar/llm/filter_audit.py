"""How text filters overlap: what each removes, in every order in which they could run.

A document is removed at the first step whose filter it fails. For each mask of failed filters (0 where a filter
fails, infinity elsewhere) and each order (the step of each filter, the inverse permutation), that step is the
minimum over the filters of mask plus step: a matrix product in which minimum and plus take the place of plus and
times. Documents that fail the same filters are removed together, so they are first summed to one row per mask.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
NO_ID = (1 << 63) - 1  # rows without id come after all others
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def removal_steps(masks: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The min-plus product: the step at which each mask's documents go in each order, infinite if they stay.

    ``masks`` is true where a filter fails, (masks x filters); ``steps`` is (orders x filters).
    """
    return (np.where(masks, 0.0, np.inf)[:, None, :] + steps[None, :, :]).min(2)


def tally(masks: np.ndarray, weights: np.ndarray, steps: np.ndarray) -> dict[str, np.ndarray]:
    """Each count of COUNTS as (orders x steps), from masks with ``weights`` of all, good and toxic documents."""
    n_orders, n = steps.shape
    at = removal_steps(masks, steps)
    removed = np.zeros((3, n_orders, n + 1), np.int64)
    row, order = np.nonzero(np.isfinite(at))
    for kind in range(3):
        np.add.at(removed[kind], (order, at[row, order].astype(int)), weights[row, kind])
    removed, good, toxic = removed[:, :, 1:]
    filters = np.argsort(steps, axis=1)  # the filter of each step
    total = weights[:, 0].sum()
    fails = (masks * weights[:, :1]).sum(0)
    alone = (masks * (masks.sum(1) == 1)[:, None] * weights[:, :1]).sum(0)
    shares = np.zeros(n, np.int64)
    np.add.at(shares, filters, removed)
    return {
        "kept": total - removed.cumsum(1),
        "removed": removed,
        "redundant": fails[filters] - removed,  # no document is left that fails a filter which has run
        "unique_fails": alone[filters],
        "good_lost": good,
        "toxic_lost": toxic,
        "shapley": shares[filters],
    }


def audit(docs: DataFrame, filters: Sequence[str], part: str = "part", good: str = "good", toxic: str = "toxic") -> DataFrame:
    """One row for each part, order of ``filters`` and step, with the document counts of COUNTS.

    Each filter is a boolean column named by one letter, true where the document fails it. ``good`` and ``toxic`` are
    boolean columns. NULL counts as false, and a NULL part as the empty text. ``kept`` documents are left after the
    step, ``removed`` ones go in it; ``redundant`` ones fail its filter but went earlier, and ``unique_fails`` fail no
    other filter. ``shapley`` is what the step's filter removes, summed over all orders. An empty table has no parts.
    The number of orders is the factorial of the number of filters.
    """
    orders = ["".join(order) for order in permutations(filters)]
    steps = np.array([[order.index(f) + 1 for f in filters] for order in orders], float)

    def combine(frame: pd.DataFrame) -> pd.DataFrame:
        counts = tally(frame[list(filters)].to_numpy(bool), frame[["n", "n_good", "n_toxic"]].to_numpy(np.int64), steps)
        keys = {"part": frame["part"].iloc[0], "filter_order": np.repeat(orders, len(filters)), "step": np.tile(range(1, len(filters) + 1), len(orders))}
        return pd.DataFrame(keys | {name: counts[name].ravel() for name in COUNTS})

    yes = lambda name: F.coalesce(F.col(name), F.lit(False)).alias(name)
    rows = docs.select(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), *map(yes, filters),
                       yes(good).alias("_good"), yes(toxic).alias("_toxic"))
    masks = rows.groupBy("part", *filters).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("_good").alias("n_good"), F.count_if("_toxic").alias("n_toxic"))
    fields = ", ".join(f"{name} bigint" for name in COUNTS)
    return masks.groupBy("part").applyInPandas(combine, f"part string, filter_order string, step int, {fields}")


def text_failures(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add the columns A to E, true where a document fails a filter: A has under 200 words, in B under half of the words
    are distinct, C has over 3% of capitals from A to Z, D holds any of ``#$%&*|``, and E repeats the text of a document
    with a smaller id. NULL texts are empty; rows without id come after all others; rows of one id don't repeat each other.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    # A lambda's argument is computed once, however often it is used.
    words = F.transform(F.array(F.regexp_extract_all(content, F.lit(WORD), F.lit(0))),
                        lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    place = F.coalesce(F.col(id).cast("bigint"), F.lit(NO_ID))
    marked = docs.withColumns({"__words": words, "__id": place, "__digest": F.sha2(content, 256)})
    marked = marked.withColumns({
        "A": F.col("__words.all") < 200,
        "B": 100 * F.col("__words.distinct") < 50 * F.col("__words.all"),
        "C": 100 * F.regexp_count(content, F.lit("[A-Z]")) > 3 * F.length(content),
        "D": content.rlike(r"[#$%&*|]"),
    }).drop("__words", text)
    # The first document of each text is looked up by id and text, so a text with many copies is spread out.
    first = docs.select(place.alias("__id"), F.sha2(content, 256).alias("__digest")).groupBy("__digest").agg(F.min("__id").alias("__id"))
    joined = marked.join(first.withColumn("__first", F.lit(True)), ["__id", "__digest"], "left")
    return joined.withColumn("E", F.col("__first").isNull()).drop("__id", "__digest", "__first")
