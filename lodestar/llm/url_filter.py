"""URL allow and block lists held in Bloom filter cascades.

A single Bloom filter answers some keys wrongly. In a cascade, the next level encodes the keys of
the corpus that the level before took for listed ones, the level after that the listed keys which
this one catches wrongly, and so on, until no key of the corpus is answered wrongly. Membership is
then exact for every key of the corpus, without a join. The first level's error rate makes the
false positives about as many as the listed keys, so all levels grow with the lists, not the corpus.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lodestar.llm.storage import written

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class BloomFilter:
    """A set of strings that never misses a member and is wrong on others at about ``error_rate``."""

    def __init__(self, keys: Iterable[str], error_rate: float, seed: int):
        keys = list(keys)
        self.hashes = max(1, round(-math.log2(error_rate)))
        self.bits = max(64, math.ceil(len(keys) * self.hashes / math.log(2)))
        self.seed = seed
        self.words = np.zeros(self.bits // 8 + 1, np.uint8)
        for key in keys:
            for bit in self._places(key):
                self.words[bit >> 3] |= 1 << (bit & 7)

    def _places(self, key: str) -> Iterator[int]:
        digest = xxhash.xxh3_128_intdigest(key.encode(), self.seed)
        start, step = digest >> 64, digest & (1 << 64) - 1 | 1
        return ((start + i * step) % self.bits for i in range(self.hashes))

    def __contains__(self, key: str) -> bool:
        return all(self.words[bit >> 3] >> (bit & 7) & 1 for bit in self._places(key))


class Cascade:
    """Exact membership of ``listed`` among the keys in the single string column of ``universe``."""

    def __init__(self, listed: set[str], universe: DataFrame, universe_size: int):
        first = BloomFilter(listed, min(0.5, max(1, len(listed)) / max(1, universe_size)), 0)
        self.levels = [first]
        (key,) = universe.columns

        def caught(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                yield frame[[k in first for k in frame[key]]]

        wrong = {row[0] for row in universe.mapInPandas(caught, universe.schema).toLocalIterator()} - listed
        inside, outside = wrong, listed
        while inside:
            level = BloomFilter(inside, 0.5, len(self.levels))
            self.levels.append(level)
            inside, outside = {k for k in outside if k in level}, inside

    def __contains__(self, key: str) -> bool:
        for depth, level in enumerate(self.levels):
            if key not in level:
                return depth % 2 == 1
        return len(self.levels) % 2 == 1


def url_host(url: Column) -> Column:
    """The host with A-Z in lower case; empty for a NULL or a url without ``://``."""
    host = F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path up to the query or fragment; empty for a NULL or a url without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def rule_keys(host: Column, path: Column, lengths: Iterable[int]) -> Column:
    """Every rule that could fit a url: each domain above its host with each path start of a listed length."""
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    starts = F.array_compact(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in sorted(lengths)]))
    return F.flatten(F.transform(domains, lambda domain: F.transform(starts, lambda start: F.concat(domain, start))))


def judge_urls(pages: DataFrame, rules: Mapping[str, str], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row.

    ``rules`` maps ``host/path`` prefixes to ``allow`` or ``block``; it must fit the driver's memory, as
    the filters built from it do. A rule fits its host and all subdomains when the url's path starts
    with the rule's path, and the longest fitting rule wins. Where none fits, ``rule`` is NULL and the
    verdict ``allow``. A NULL url has an empty host and path. Existing columns of these names are replaced.
    """
    lengths = {len(rule) - len(rule.partition("/")[0]) for rule in rules} or {0}
    judged = pages.drop("host", "path", "rule", "verdict")
    judged = judged.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    keys = rule_keys(F.col("host"), F.col("path"), lengths)
    universe = written(judged.select(F.explode(keys).alias("key")).distinct(), "url-keys")
    size = universe.count()
    cascades = {
        verdict: Cascade({rule for rule, own in rules.items() if own == verdict}, universe, size)
        for verdict in sorted(set(rules.values()))
    }

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for own in frame.pop("__keys"):
                by_length = sorted(own, key=len, reverse=True)
                hits = ((key, verdict) for key in by_length for verdict, listed in cascades.items() if key in listed)
                found.append(next(hits, (None, "allow")))
            frame["rule"], frame["verdict"] = [f[0] for f in found], [f[1] for f in found]
            yield frame

    schema = StructType([*judged.schema.fields, StructField("rule", StringType()), StructField("verdict", StringType())])
    return judged.withColumn("__keys", keys).mapInPandas(judge, schema)
