"""Joins of rows that share a cell, in blocks of bounded size, each handled by numpy code."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.storage import written


def in_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Add ``block`` so that each pair of a home row and a probe row of one cell meets in one block.

    ``rows`` has ``cell``, ``probe`` (boolean) and ``id``. A cell of more than ``block_rows`` rows of a kind is
    cut into a grid of blocks: its home rows go to every column of their grid row, its probe rows to every
    row of their column. So no block holds many more than ``block_rows`` rows of a kind.
    """
    blocks = lambda probe: F.ceil(F.count_if(F.col("probe") == probe) / block_rows).cast("long")
    large = rows.groupBy("cell").agg(blocks(False).alias("__down"), blocks(True).alias("__across"))
    large = written(large.where("__down > 1 OR __across > 1"), "large-cells")
    down, across = (F.greatest(F.lit(1), F.coalesce(c, F.lit(1))) for c in ("__down", "__across"))
    own = F.pmod(F.xxhash64("id"), F.when(F.col("probe"), across).otherwise(down)) + 1
    every = F.explode(F.sequence(F.lit(1).cast("long"), F.when(F.col("probe"), down).otherwise(across)))
    placed = rows.join(large, "cell", "left").withColumn("__own", own).withColumn("__each", every)
    row, column = (F.when(F.col("probe") == kind, F.col("__each")).otherwise(F.col("__own")) for kind in (True, False))
    return placed.withColumn("block", F.xxhash64("cell", row, column)).select(*rows.columns, "block")


def per_block(rows: DataFrame, work: Callable[..., Iterable[pd.DataFrame]], schema: str) -> DataFrame:
    """Call ``work`` with the columns of each block as numpy arrays, and gather the frames it returns."""
    names = rows.columns

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _whole_blocks(frames):
            arrays = {name: frame[name].to_numpy() for name in names}
            block = arrays["block"]
            starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
            for start, end in zip(starts, np.r_[starts[1:], len(block)]):
                yield from work(**{name: values[start:end] for name, values in arrays.items() if name != "block"})

    return rows.repartition("block").sortWithinPartitions("block").mapInPandas(run, schema)


def _whole_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut sorted frames anew, so that no block is spread over two of them."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        block = frame["block"].to_numpy()
        cut = int(np.argmax(block == block[-1]))
        if cut or held and held[-1]["block"].iloc[-1] != block[0]:
            yield pd.concat([*held, frame[:cut]], ignore_index=True)
            held = []
        held.append(frame[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def local_roots(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked id with the smallest id it reaches through the given links, itself left out."""
    ids, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    i, j = at[: len(left)], at[len(left) :]
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    linked = root != np.arange(len(ids))
    return ids[linked], ids[root[linked]]
