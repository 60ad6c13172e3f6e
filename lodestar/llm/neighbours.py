"""Approximate nearest neighbours by a neighbour graph.

The graph is built by NN-descent: neighbours of neighbours are likely neighbours. It starts from vectors that
lie on the same side of some random planes. In each round, the neighbours of every vector, in both
directions, are joined in Spark and measured against each other, and every vector keeps the nearest it has met.
A search is greedy: from a few starting points, it goes on from the nearest vectors found so far to their
neighbours until the nearest ``pool`` of them have all been visited.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.cells import per_block
from lodestar.llm.storage import written
from lodestar.llm.vectors import length_of, pack, unpack, usable

DEGREE = 24  # neighbours that a vector keeps
STARTS = 4  # sets of random planes
ROUNDS = 2
CELL_ROWS = 512
OFFERS = 6  # neighbours that a vector takes from one meeting
POOL = 1000  # nearest vectors a search keeps in view; recall on unclustered data needs many
QUERIES_AT_ONCE = 4096
PAIRS_AT_ONCE = 1 << 15  # distances measured at a time, however many queries want one vector


def packed_vectors(vectors: DataFrame, id: str, embedding: str) -> tuple[DataFrame, int]:
    """``id`` and ``vec`` of all usable vectors, and the number of components."""
    rows = vectors.select(F.col(id).alias("id"), F.col(embedding).cast("array<double>").alias("v")).where(usable(F.col("v")))
    length = length_of(rows, "v")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[["id"]].assign(vec=[pack(v, length) for v in frame["v"]])

    return written(rows.dropDuplicates(["id"]).mapInPandas(run, "id bigint, vec binary"), "packed-vectors"), length


def nearest_of_each(ids: np.ndarray, points: np.ndarray, k: int) -> pd.DataFrame:
    """Each vector's ``k`` nearest among the given ones."""
    squares = (points**2).sum(1)
    distances = squares[:, None] + squares - 2 * points @ points.T
    distances[ids[:, None] == ids] = np.inf
    k = min(k, len(ids) - 1)
    near = np.argpartition(distances, k - 1, axis=1)[:, :k]
    gaps = np.take_along_axis(distances, near, 1)
    found = pd.DataFrame({"node": np.repeat(ids, k), "other": ids[near].ravel(), "distance": np.maximum(gaps, 0).ravel()})
    return found[np.isfinite(gaps).ravel()]


def keep_nearest(links: DataFrame, k: int) -> DataFrame:
    """``node`` and ``near``, its ``k`` nearest as (distance, other); a node has few links beyond those it keeps."""
    near = F.slice(F.sort_array(F.collect_set(F.struct("distance", "other"))), 1, k)
    return links.groupBy("node").agg(near.alias("near"))


LINK = "node bigint, other bigint, distance double"


def build_graph(vectors: DataFrame, length: int, degree: int = DEGREE) -> DataFrame:
    """The neighbour graph of ``id`` and ``vec``: ``node`` and ``near``, an array of (distance, other)."""

    def meet(id: np.ndarray, vec: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
        # Cells are cut at random where they are large; no vector depends on one meeting.
        for at in range(0, len(id), 2 * CELL_ROWS):
            ids, points = id[at : at + 2 * CELL_ROWS], vec[at : at + 2 * CELL_ROWS]
            if len(ids) > 1:
                yield nearest_of_each(ids, unpack(points, length), k)

    planes = max(0, math.ceil(math.log2(max(1, vectors.count()) / CELL_ROWS)))
    normals = np.random.default_rng(0).standard_normal((STARTS, length, planes))

    def sides(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                points = unpack(frame["vec"], length)
                for start in range(STARTS):
                    cell = ((points @ normals[start] > 0) << np.arange(planes)).sum(1)
                    yield frame.assign(cell=cell * STARTS + start)

    cells = vectors.mapInPandas(sides, "id bigint, vec binary, cell bigint")
    # A part number by a hash keeps a cell of near copies from meeting in one task.
    parts = cells.groupBy("cell").agg(F.ceil(F.count("*") / (2 * CELL_ROWS)).alias("parts"))
    cells = cells.join(written(parts.where("parts > 1"), "large-cells"), "cell", "left")
    part = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))
    cells = cells.select("id", "vec", F.xxhash64("cell", part).alias("block"))
    links = per_block(cells, lambda id, vec: meet(id, vec, degree), LINK)
    graph = written(keep_nearest(links, degree), "neighbour-graph")
    for _ in range(ROUNDS):
        members = neighbours_both_ways(graph, degree).unionAll(graph.select("node", F.col("node").alias("other")))
        known = members.join(vectors, F.col("other") == F.col("id")).select("id", "vec", F.col("node").alias("block"))
        met = per_block(known, lambda id, vec: meet(id, vec, OFFERS), LINK)
        kept = graph.select("node", F.inline("near")).select("node", "other", "distance")
        graph = written(keep_nearest(kept.unionAll(met), degree), "neighbour-graph")
    return graph


def neighbours_both_ways(graph: DataFrame, degree: int) -> DataFrame:
    """``node`` and ``other`` for links in both directions; of those that lead to a much-linked vector, about ``degree``."""
    out = graph.select("node", F.inline("near")).select("node", "other")
    popular = out.groupBy("other").count()
    back = out.join(popular, "other").where(F.pmod(F.xxhash64("node", "other"), F.col("count")) < degree)
    return out.unionAll(back.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct()


def distances_between(left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Distances between the rows ``i`` of ``left`` and ``j`` of ``right``, in slices of bounded size."""
    for at in range(0, len(i), PAIRS_AT_ONCE):
        own = slice(at, at + PAIRS_AT_ONCE)
        yield own, np.sqrt(((left[i[own]] - right[j[own]]) ** 2).sum(1))


def search(graph: DataFrame, vectors: DataFrame, length: int, queries: DataFrame, starts: DataFrame, k: int, pool: int = POOL) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has ``id`` and ``vec`` and must fit one block of QUERIES_AT_ONCE; ``starts`` has ``query_id`` and
    ``other``. A query's own id is no candidate. ``score`` is the Euclidean distance in double precision.
    """
    rows = sorted(queries.collect(), key=lambda row: row.id)  # a block of queries, bounded by the caller
    known = np.array([row.id for row in rows], np.int64)
    points = unpack([row.vec for row in rows], length)
    links = written(neighbours_both_ways(graph, DEGREE).groupBy("node").agg(F.collect_list("other").alias("others")), "graph-links")

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                wanted = np.concatenate(frame["queries"].to_list())
                owner = np.repeat(np.arange(len(frame)), frame["queries"].map(len))
                ids, own = frame["id"].to_numpy(), unpack(frame["vec"], length)
                for part, distances in distances_between(own, points, owner, np.searchsorted(known, wanted)):
                    yield pd.DataFrame({"query_id": wanted[part], "other": ids[owner[part]], "distance": distances})

    def measured(pairs: DataFrame) -> DataFrame:
        wanted = pairs.where("query_id != other").groupBy("other").agg(F.collect_set("query_id").alias("queries"))
        return wanted.join(vectors, F.col("other") == F.col("id")).select("id", "vec", "queries").mapInPandas(
            measure, "query_id bigint, other bigint, distance double"
        )

    def nearest(found: DataFrame) -> DataFrame:
        once = found.groupBy("query_id", "other").agg(F.min("distance").alias("distance"), F.min("fresh").alias("fresh"))
        best = F.slice(F.sort_array(F.collect_list(F.struct("distance", "other", "fresh"))), 1, pool)
        return once.groupBy("query_id").agg(best.alias("best")).select("query_id", F.inline("best"))

    view = written(nearest(measured(starts).withColumn("fresh", F.lit(True))), "search")
    while view.where("fresh").limit(1).count():
        ahead = view.where("fresh").join(links, F.col("other") == F.col("node")).select("query_id", F.explode("others").alias("other"))
        new = ahead.distinct().join(view.select("query_id", "other"), ["query_id", "other"], "left_anti")
        visited = view.withColumn("fresh", F.lit(False))
        view = written(nearest(visited.unionByName(measured(new).withColumn("fresh", F.lit(True)))), "search")
    best = F.slice(F.sort_array(F.collect_list(F.struct("distance", "other"))), 1, k)
    ranked = view.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "found"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), F.col("found.other").alias("vec_id"), F.col("found.distance").alias("score"))


def nearest_neighbours(vectors: DataFrame, chosen: str, k: int = 10, id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of every row for which the SQL condition ``chosen`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance; ties go to the
    smaller id. A search starts from the query's own neighbours in the graph and a few fixed vectors. Vectors
    that are NULL, all zeros or hold NULL or non-finite components take no part, as do rows without id; of
    rows that share an id, one is used. Queries run in blocks, so their number has no limit.
    """
    packed, length = packed_vectors(vectors.where(F.col(id).isNotNull()), id, embedding)
    graph = build_graph(packed, length)
    queries = packed.withColumnRenamed("id", id).where(chosen).withColumnRenamed(id, "id")
    fixed = [row.id for row in packed.orderBy(F.xxhash64("id")).limit(DEGREE).select("id").collect()]
    blocks = -(-queries.count() // (QUERIES_AT_ONCE // 2))
    results = []
    for block in range(max(1, blocks)):
        own = queries.where(F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))) == block)
        known = own.join(graph, F.col("id") == F.col("node")).select(F.col("id").alias("query_id"), F.inline("near"))
        far = own.select(F.col("id").alias("query_id"), F.explode(F.lit(fixed).cast("array<bigint>")).alias("other"))
        results.append(search(graph, packed, length, own, known.select("query_id", "other").unionAll(far), k))
    return reduce(DataFrame.unionAll, results)
