"""Sparse-vector and flagged-term jobs (``sparse_vectors``, ``flagged_terms``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.operators import similarity as sim
from lodestar.operators import terms
from lodestar.sources.tables import read_table

# Decimals of the reported similarity of each pair.
DIGITS = 10


def vector_norms(spark: SparkSession, tables: str) -> DataFrame:
    """Euclidean norm of each sparse vector."""
    return sim.vector_norms(read_table(spark, tables, "sparse_vectors"))


def cosine_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Cosine of every pair of vectors sharing a feature."""
    return sim.cosine_pairs(read_table(spark, tables, "sparse_vectors"), digits=DIGITS)


def vector_top_similar(spark: SparkSession, tables: str) -> DataFrame:
    """Per vector, its ten most similar others."""
    return sim.top_similar(sim.cosine_pairs(read_table(spark, tables, "sparse_vectors")), k=10)


def term_flag_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per (term, parsed flag)."""
    return terms.term_flag_counts(read_table(spark, tables, "flagged_terms"))


def term_flag_order(spark: SparkSession, tables: str) -> DataFrame:
    """The term-flag counts numbered true first, then by term."""
    return terms.term_flag_order(term_flag_counts(spark, tables))
