"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two fingerprints that differ in d bits have bit counts, segment by segment, that differ by d in sum
at most. The counts of 2-bit segments are therefore points on a grid, and close fingerprints are
close points under Manhattan distance. The segments are dealt into groups such that in one group at
least, a close pair differs by one step or none. In each group, a fingerprint looks up its own grid
cell and those one step above it; what it meets there is then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.cells import in_blocks, local_roots, per_block
from lodestar.llm.components import connected
from lodestar.llm.storage import written

SEED = 42
SEGMENTS = 32
BLOCK_ROWS = 2048
HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle: int) -> int:
    """The signed 64-bit fingerprint of a text: a bit is 1 if set in over half of the shingles' XXH64 hashes.

    Shingles are runs of ``shingle`` words with A-Z in lower case; fewer words make one shingle, none give 0.
    """
    # bytes.lower and bytes.split know ASCII letters and white space only.
    words = (text or "").encode(errors="replace").lower().split()
    if not words:
        return 0
    runs = [b" ".join(run) for run in zip(*(words[i:] for i in range(shingle)))] or [b" ".join(words)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(runs), HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(run, SEED) for run in runs[at : at + HASHES_AT_ONCE]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(runs), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` of every row; a NULL text counts as empty."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["fingerprint"] = [simhash(t, shingle) for t in frame.pop("__text")]
            yield frame

    rows = docs.select(id, F.col(text).alias("__text"))
    return rows.mapInPandas(run, f"`{id}` {docs.schema[id].dataType.simpleString()}, fingerprint bigint")


def _long(bits: int) -> Column:
    """64 bits as Spark's signed long."""
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def grid_rows(prints: DataFrame, max_bits: int) -> DataFrame:
    """Grid cells of each fingerprint: where it lies (home rows) and where it looks (probe rows)."""
    groups = max_bits // 2 + 1
    value = F.col("fingerprint")
    # Bit counts of all 2-bit segments at once, each in its own two bits.
    low, high = (F.shiftrightunsigned(value, bit).bitwiseAND(0x5555555555555555) for bit in (0, 1))
    counts = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    rows = prints.withColumn("__counts", counts)
    places = []
    for group in range(groups):
        segments = range(group, SEGMENTS, groups)
        home = F.col("__counts").bitwiseAND(_long(sum(3 << 2 * s for s in segments)))
        place = lambda key, probe, g=group: F.struct(F.xxhash64(F.lit(g), key).alias("cell"), F.lit(probe).alias("probe"))
        places += [place(home, False), place(home, True)]
        for s in segments:
            count = F.shiftrightunsigned("__counts", 2 * s).bitwiseAND(3)
            # One step up turns 00 into 01 and 01 into 10.
            for bits, flip in ((0, 1), (1, 3)):
                places.append(F.when(count == bits, place(home.bitwiseXOR(_long(flip << 2 * s)), True)))
    return rows.select(value.alias("id"), F.explode(F.array_compact(F.array(*places))).alias("p")).select("id", "p.*")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Rows whose fingerprints differ in ``max_bits`` or fewer bits are linked; ``component_id`` is the smallest
    id reachable by links, the row's own included. Rows without words share fingerprint 0. A row whose id
    is NULL keeps its place and never names a component unless all of its component's ids are NULL.
    """
    prints = written(fingerprints(docs, shingle, id, text), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min(id).alias("__first"))

    def compare(id: np.ndarray, probe: np.ndarray, cell: np.ndarray) -> Iterator[pd.DataFrame]:
        home, other = id[~probe], id[probe]
        if not len(home) or not len(other):
            return
        bits = np.bitwise_count(home.view(np.uint64)[:, None] ^ other.view(np.uint64)[None, :])
        i, j = np.nonzero((bits <= max_bits) & (bits > 0))
        if len(i):
            yield pd.DataFrame(dict(zip(("node", "root"), local_roots(home[i], other[j]))))

    blocks = in_blocks(grid_rows(distinct, max_bits), BLOCK_ROWS)
    roots = connected(per_block(blocks, compare, "node bigint, root bigint"))
    groups = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    named = groups.groupBy("root").agg(F.min("__first").alias("component_id"))
    return prints.join(groups.select("fingerprint", "root").join(named, "root"), "fingerprint").select(
        id, "fingerprint", "component_id"
    )


def keep_one(docs: DataFrame, id: str = "doc_id", **settings) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component, the row named by its ``component_id``.

    Rows that share that id are kept together, and rows whose id is NULL are all kept.
    """
    found = near_duplicates(docs, id=id, **settings)
    dropped = found.where(F.col(id) != F.col("component_id")).select(id)
    return docs.join(dropped, id, "left_anti").select(*docs.columns)
