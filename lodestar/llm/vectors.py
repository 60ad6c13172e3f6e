"""Embeddings as packed numbers, which numpy reads without copying row by row."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(embedding: Column) -> Column:
    """Whether a vector has only finite components, at least one of them not zero."""
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    return F.coalesce(F.forall(embedding, finite) & F.exists(embedding, lambda x: x != 0), F.lit(False))


def length_of(vectors: DataFrame, embedding: str) -> int:
    """The number of components of the longest vector; shorter ones count as ending in zeros."""
    return vectors.agg(F.max(F.size(embedding))).first()[0] or 0


def packed_kind(vectors: DataFrame, embedding: str) -> str:
    """The numpy type that holds the components of a column as they are: single precision only where the column has it."""
    return "<f4" if vectors.schema[embedding].dataType.simpleString() == "array<float>" else "<f8"


def pack(values: Sequence[float], length: int, kind: str = "<f8") -> bytes:
    """One vector, filled up with zeros to ``length`` components."""
    return np.pad(np.asarray(values, kind), (0, length - len(values))).tobytes()


def unpack(packed: Sequence[bytes], length: int, kind: str = "<f8") -> np.ndarray:
    """A matrix of doubles with a row for each packed vector."""
    return np.frombuffer(b"".join(packed), kind).reshape(len(packed), length).astype("<f8", copy=False)
