"""Phrases whose words occur together more often than apart, mined in shards.

The corpus is dealt into a few shards. A phrase that occurs ``least`` times in all occurs at least
``least / SHARDS`` times in one of them, so each shard is mined completely at that lowered support, and what is
frequent in any shard is a candidate. A second pass counts the candidates over the whole corpus, as text, exactly.

Mining compares fingerprints: a clash can only add a candidate, never lose one. The candidates go to the
tasks of the second pass as a bit field of fixed size. In a huge corpus it fills up and lets more phrases pass,
which costs time but changes no count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.storage import written

SHARDS = 4
FIELD_BITS = 27  # the bit field of candidates takes 16 MB
TEXT_AT_ONCE = 1 << 18
PRINTS_AT_ONCE = 1 << 20
PHRASES_AT_ONCE = 100_000
BUCKET_BYTES = 8 << 20  # text whose phrases make one bucket, on average

GAP = re.compile(rb"[ .,;:!?\n-\r]")
# What a byte is: part of a word, a space, or an end of a piece.
WORD, SPACE, BREAK = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = SPACE
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = BREAK

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers from 0 to ``n - 1``, modulo 2 to the 64."""
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)])


class PhraseFinder:
    """Places and fingerprints of all phrases of up to ``most_words`` words in text."""

    def __init__(self, most_words: int):
        self.most_words = most_words
        self.ahead = re.compile(rb"(?: [^ ]*){0,%d}" % most_words)
        self.up, self.down = powers(BASE, 1), powers(INVERSE, 1)

    def parts(self, texts: list[str | None]) -> Iterator[tuple[bytes, int]]:
        """Lower-cased text in parts of about TEXT_AT_ONCE bytes, and where the next part begins.

        A part goes on for a few words after that, so that a phrase lies whole in the part where it begins.
        """
        sizes = np.cumsum([len(t or "") for t in texts]) // TEXT_AT_ONCE
        for _, run in groupby(zip(sizes, texts), key=itemgetter(0)):
            text = "\n".join(t or "" for _, t in run).encode().lower().replace(b"\t", b" ")
            while b"  " in text:
                text = text.replace(b"  ", b" ")
            at = 0
            while at < len(text):
                gap = GAP.search(text, at + TEXT_AT_ONCE)
                end = gap.start() if gap else len(text)
                yield text[at : self.ahead.match(text, end).end()], end - at
                at = end

    def words_before(self, text: bytes, end: int) -> int:
        """The number of words that begin before ``end``."""
        word = KINDS[np.frombuffer(text, np.uint8)[:end]] == WORD
        return int(np.count_nonzero(word[1:] & ~word[:-1])) + int(word[:1].sum())

    def phrases(self, text: bytes, end: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and fingerprints of the phrases that begin before ``end``; one word counts as a phrase."""
        codes = np.frombuffer(text, np.uint8)
        if len(codes) >= len(self.up):
            self.up, self.down = powers(BASE, len(codes) + 1), powers(INVERSE, len(codes) + 1)
        edges = np.flatnonzero(np.diff(np.r_[False, KINDS[codes] == WORD, False].astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        own = np.searchsorted(starts, end)
        # Words of one piece have one space between them.
        follows = (starts[1:] == ends[:-1] + 1) & (KINDS[codes[ends[:-1]]] == SPACE) if len(starts) else np.zeros(0, bool)
        sums = np.r_[np.uint64(0), np.cumsum((codes + np.uint64(1)) * self.up[: len(codes)])]
        places, whole = [], np.ones(len(starts), bool)
        for n in range(self.most_words):
            whole = whole[: len(starts) - n]
            if n:
                whole = whole & follows[n - 1 :]
            first = np.flatnonzero(whole[:own])
            places.append((starts[first], ends[first + n]))
        low, high = (np.concatenate(x) for x in zip(*places))
        prints = (sums[high] - sums[low]) * self.down[low] + np.uint64(seed)
        prints = (prints ^ prints >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return low, high, (prints ^ prints >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def by_group(frame: pd.DataFrame) -> Iterator[tuple[str, int, list[str | None]]]:
    """The texts of each group, with a number that sets its fingerprints apart."""
    for group, texts in frame.groupby("group", sort=False)["text"]:
        yield group, int(pd.util.hash_array(np.array([group], object))[0]), texts.tolist()


def summed(prints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint once, in order, with the sum of its counts."""
    order = np.argsort(prints, kind="stable")
    prints, counts = prints[order], counts[order]
    starts = np.flatnonzero(np.r_[True, prints[1:] != prints[:-1]])[: len(prints)]
    return prints[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def candidate_field(docs: DataFrame, least: int, most_words: int) -> np.ndarray:
    """Mine each shard at its local support; the bits of all locally frequent phrases."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 16 + total // BUCKET_BYTES

    def fingerprints(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder, shard = PhraseFinder(most_words), TaskContext.get().partitionId() % SHARDS
        borders = np.arange(1, buckets, dtype=np.uint64) << np.uint64(32)
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def dealt() -> pd.DataFrame:
            prints, counts = summed(*(np.concatenate(x) for x in zip(*held)))
            held.clear()
            cuts = np.searchsorted(prints, borders)
            rows = zip(np.split(prints.astype("<u4"), cuts), np.split(counts.astype("<u4"), cuts))
            rows = [(shard, i, p.tobytes(), c.tobytes()) for i, (p, c) in enumerate(rows) if len(p)]
            return pd.DataFrame(rows, columns=["shard", "bucket", "prints", "counts"])

        for frame in frames:
            for _, seed, texts in by_group(frame):
                for text, end in finder.parts(texts):
                    prints = finder.phrases(text, end, seed)[2]
                    # The bucket comes from the lower half of a fingerprint, which keeps the upper half in it.
                    bucket = (prints & np.uint64(0xFFFFFFFF)) * np.uint64(buckets) >> np.uint64(32)
                    prints = bucket << np.uint64(32) | prints >> np.uint64(32)
                    held.append(summed(prints, np.ones(len(prints), np.int64)))
                    if sum(len(p) for p, _ in held) > PRINTS_AT_ONCE:
                        yield dealt()
        if held:
            yield dealt()

    def mine(frame: pd.DataFrame) -> pd.DataFrame:
        prints, counts = (np.frombuffer(b"".join(frame[c]), t) for c, t in (("prints", "<u4"), ("counts", "<u4")))
        prints, counts = summed(prints, counts.astype(np.int64))
        bits = np.unique(prints[counts * SHARDS >= least] >> np.uint32(32 - FIELD_BITS)).astype(np.uint64)
        words, starts = np.unique(bits >> np.uint64(6), return_index=True)
        ones = np.uint64(1) << (bits & np.uint64(63))
        field = np.bitwise_or.reduceat(ones, starts) if len(bits) else ones
        return pd.DataFrame({"word": words.astype(np.int64), "bits": field.view(np.int64)})

    mined = docs.mapInPandas(fingerprints, "shard int, bucket bigint, prints binary, counts binary")
    found = mined.groupBy("shard", "bucket").applyInPandas(mine, "word bigint, bits bigint")
    # At most one row for each word of the field, however many phrases there are.
    rows = found.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    field = np.zeros(1 << FIELD_BITS - 6, np.int64)
    field[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return field.view(np.uint64)


def count_phrases(docs: DataFrame, least: int, most_words: int) -> DataFrame:
    """``(group, phrase, n)``: every phrase that occurs ``least`` times in its group, from rows of ``group`` and ``text``.

    The empty phrase has the number of all words of the group.
    """
    field = docs.sparkSession.sparkContext.broadcast(candidate_field(docs, least, most_words))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder, bits = PhraseFinder(most_words), field.value
        held: dict[str, Counter[bytes]] = {}

        def counted() -> pd.DataFrame:
            rows = [(group, phrase.decode(), n) for group, own in held.items() for phrase, n in own.items()]
            held.clear()
            return pd.DataFrame(rows, columns=["group", "phrase", "n"])

        for frame in frames:
            for group, seed, texts in by_group(frame):
                for text, end in finder.parts(texts):
                    low, high, prints = finder.phrases(text, end, seed)
                    places = prints >> np.uint64(64 - FIELD_BITS)
                    likely = bits[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1) == 1
                    own = held.setdefault(group, Counter())
                    own.update([text[a:b] for a, b in zip(low[likely].tolist(), high[likely].tolist())])
                    own[b""] += finder.words_before(text, end)
                    if sum(map(len, held.values())) > PHRASES_AT_ONCE:
                        yield counted()
        if held:
            yield counted()

    rows = docs.mapInPandas(count, "group string, phrase string, n bigint")
    return rows.groupBy("group", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def join_words(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def cut_score(a: Column, left: Column, right: Column) -> Column:
    """1,000,000 a a / (left right), rounded down; exact where the products pass 64 bits."""
    a, left, right = (c.cast("decimal(19, 0)") for c in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7, 0)") * (a * a), left * right)


def collocations(
    docs: DataFrame, group: str = "lang", text: str = "text", least: int = 10, most_words: int = 3, within: float = 0.5, top: int = 2000
) -> DataFrame:
    """``(group, rank, phrase, a, l, r, n, score)``: each group's ``top`` phrases of 2 to ``most_words`` words.

    Words are split at spaces and tabs; sentence marks and line ends part the text, and phrases do not cross them.
    Only A to Z are lower-cased. ``a`` is how often the phrase occurs (``least`` times or more), and ``n`` the number
    of words in the group. Cut in two, the phrase has parts that occur ``l`` and ``r`` times, and scores
    1,000,000 a a / (l r), rounded down; the cut with the lowest score counts, and of equal ones the first. Phrases
    that occur inside one longer phrase at least ``within`` of the time are left out. Order: score, ``a``, phrase.
    A NULL group is called ``und``, and a NULL text is empty.
    """
    rows = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("group"), F.col(text).alias("text"))
    counts = written(count_phrases(rows, least, most_words), "phrase-counts")
    words = F.split("phrase", " ")
    phrases = counts.where("phrase LIKE '% %'").withColumns({"words": words, "size": F.size(words)})

    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    sides = phrases.select("group", "phrase", F.col("n").alias("a"), "words", "size", cut).select(
        "group", "phrase", "a", "cut", F.explode(F.array(
            F.struct(F.lit(True).alias("left"), join_words(F.col("words"), F.lit(1), F.col("cut")).alias("part")),
            F.struct(F.lit(False).alias("left"), join_words(F.col("words"), F.col("cut") + 1, F.col("size") - F.col("cut")).alias("part")),
        )).alias("side")).select("group", "phrase", "a", "cut", "side.left", "side.part")
    parts = counts.select("group", F.col("phrase").alias("part"), F.col("n").alias("times"))
    both = sides.join(parts, ["group", "part"]).groupBy("group", "phrase", "a", "cut").agg(
        F.max(F.when(F.col("left"), F.col("times"))).alias("l"), F.max(F.when(~F.col("left"), F.col("times"))).alias("r"))
    score = cut_score(*map(F.col, "alr")).alias("score")
    best = both.groupBy("group", "phrase", "a").agg(F.min(F.struct(score, "cut", "l", "r")).alias("best"))

    # Every shorter phrase inside a phrase, with how often the longer one occurs.
    inner = F.expr("""flatten(transform(sequence(2, size - 1), k ->
        transform(sequence(1, size - k + 1), i -> array_join(slice(words, i, k), ' '))))""")
    inside = phrases.where("size > 2").select("group", "n", F.explode(inner).alias("phrase")).groupBy("group", "phrase").agg(
        F.max("n").alias("longer"))
    alone = best.join(inside, ["group", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") < within * F.col("a")))

    order = Window.partitionBy("group").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("group", F.col("n"))
    return ranked.join(totals, "group").select(
        F.col("group").alias(group), F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
