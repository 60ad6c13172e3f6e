"""Toxicity by the nearest labelled examples under TF-IDF cosine.

All words of the labelled examples span the vectors. Words that toxic examples hold more often than chance
explains weigh more, but no word is left out. An inverted index lists, for each word, the examples that hold it,
in blocks with the highest weight of each. What the few most frequent words add to a cosine comes from one matrix
product for many texts. A search then reads the lists of the other words, but for the blocks whose best possible
cosine cannot reach the nearest examples found so far, so the neighbours are exact. Votes are weighted
by cosine and smoothed towards the share of toxic examples, which is also the score of texts without known words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.storage import written

WORD = re.compile(r"\w+")
EXAMPLES = 3_000  # labelled examples at most, taken in the order of a hash of their id; the time per text grows with them
CHANCE = 10.0  # log-likelihood ratio that a word reaches by chance; what lies above it adds to the word's weight
NEIGHBOURS = 15
BLOCK = 64
FREQUENT = 1 / 32  # share of the examples above which a word's weights are kept as a row of a matrix
THRESHOLD = 0.3
TEXTS_AT_ONCE = 200


def words_in(text: str | None) -> Counter[str]:
    """Each word of a text in lower case, with its count."""
    return Counter(WORD.findall((text or "").lower()))


def runs_between(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end, one run after another."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + np.repeat(starts - lengths.cumsum() + lengths, lengths)


class ExampleIndex:
    """Labelled examples as sparse TF-IDF vectors of length one, listed by term and block.

    ``counts`` has the words of each example, ``number`` the place of each word in ``weights``.
    """

    def __init__(self, counts: Sequence[dict[str, int]], toxic: Sequence[int], ids: Sequence[int], number: dict[str, int], weights: np.ndarray):
        self.number, self.weights = number, weights
        toxic = np.asarray(toxic, float)
        self.prior = float(toxic.mean()) if len(toxic) else 0.0
        vectors = [self.vector(own) for own in counts]
        # Examples with the same leading term lie together, which keeps the blocks' highest weights low.
        leading = [terms[values.argmax()] if len(terms) else -1 for terms, values in vectors]
        order = np.lexsort((np.asarray(ids), leading)) if len(ids) else np.zeros(0, int)
        self.toxic, self.ids = toxic[order], np.asarray(ids)[order]
        sizes = [len(vectors[i][0]) for i in order]
        terms, values = (np.concatenate([vectors[i][part] for i in order] or [np.zeros(0, kind)]) for part, kind in enumerate((int, float)))
        example = np.repeat(np.arange(len(order)), sizes)
        frequent = np.flatnonzero(np.bincount(terms, minlength=len(weights)) > FREQUENT * len(order))
        self.row = np.full(len(weights), -1)
        self.row[frequent] = np.arange(len(frequent))
        rows = self.row[terms]
        self.matrix = np.zeros((len(frequent), len(order)))
        self.matrix[rows[rows >= 0], example[rows >= 0]] = values[rows >= 0]
        terms, example, values = terms[rows < 0], example[rows < 0], values[rows < 0]
        by_term = np.lexsort((example, terms))
        terms, self.example, self.value = terms[by_term], example[by_term], values[by_term]
        block = self.example // BLOCK
        heads = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (block[1:] != block[:-1])][: len(terms)])
        self.head = np.r_[heads, len(terms)]  # where the examples of each term and block start
        self.block = block[heads]
        self.highest = np.maximum.reduceat(self.value, heads) if len(heads) else self.value
        self.start = np.searchsorted(terms[heads], np.arange(len(weights) + 1))  # where the blocks of each term start

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Known terms of a text and their weights, which make a vector of length one."""
        terms = np.fromiter(map(self.number.get, counts, repeat(-1)), int, len(counts))
        times = np.fromiter(counts.values(), float, len(counts))[terms >= 0]
        terms = terms[terms >= 0]
        values = (1 + np.log(times)) * self.weights[terms]
        return terms, values / (np.linalg.norm(values) or 1)

    def nearest(self, texts: Sequence[dict[str, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text, positions and cosines of the ``k`` nearest examples that share a term; ties go to the smaller position."""
        vectors = [self.vector(own) for own in texts]
        frequent = np.zeros((len(texts), len(self.matrix)))
        for own, (terms, values) in zip(frequent, vectors):
            rows = self.row[terms]
            own[rows[rows >= 0]] = values[rows >= 0]
        rare = [(terms[self.row[terms] < 0], values[self.row[terms] < 0]) for terms, values in vectors]
        return [self._complete(part, *own, k) for part, own in zip(frequent @ self.matrix, rare)]

    def _complete(self, cosines: np.ndarray, terms: np.ndarray, values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Add the other terms to the ``cosines`` by frequent terms, where that can matter, and pick the nearest."""
        starts, ends = self.start[terms], self.start[terms + 1]
        lists = runs_between(starts, ends)
        weights, blocks = np.repeat(values, ends - starts), self.block[lists]
        bounds = np.maximum.reduceat(cosines, np.arange(0, len(cosines), BLOCK))
        bounds = bounds + np.bincount(blocks, weights * self.highest[lists], len(bounds))

        # The k-th cosine so far can only rise, so blocks that cannot reach it hold none of the nearest.
        least = np.partition(cosines, -k)[-k] if len(cosines) > k else 0.0
        own = bounds[blocks] >= least - 1e-9
        begin, end = self.head[lists[own]], self.head[lists[own] + 1]
        held = runs_between(begin, end)
        cosines = cosines + np.bincount(self.example[held], np.repeat(weights[own], end - begin) * self.value[held], len(cosines))
        least = np.partition(cosines, -k)[-k] if len(cosines) > k else 0.0
        places = np.flatnonzero((cosines >= least - 1e-9) & (cosines > 0))
        places = places[np.lexsort((places, -cosines[places].round(9)))[:k]]
        return places, cosines[places]

    def score(self, texts: Sequence[dict[str, int]], k: int = NEIGHBOURS) -> list[tuple[float, list[int]]]:
        """For each text, the smoothed share of toxic votes and the ids of the examples that voted."""
        if not len(self.ids):
            return [(self.prior, [])] * len(texts)
        scores = []
        for places, cosines in self.nearest(texts, k):
            votes = (cosines @ self.toxic[places] + self.prior) / (cosines.sum() + 1)
            scores.append((float(min(1.0, max(0.0, votes))), self.ids[places].tolist()))
        return scores


def toxic_emphasis(counts: Sequence[dict[str, int]], toxic: Sequence[int], number: dict[str, int]) -> np.ndarray:
    """A factor of at least 1 for each word, higher for those that toxic examples hold more often than by chance."""
    terms = np.array([number[word] for own in counts for word in own], int)
    bad = np.bincount(terms, np.repeat(np.asarray(toxic, float), np.array([len(own) for own in counts], int)), len(number))
    held = np.bincount(terms, minlength=len(number))
    share = min(max(np.mean(toxic), 1e-9), 1 - 1e-9) if len(toxic) else 0.5
    part = lambda n, expected: n * np.log(np.maximum(n, 1) / expected)
    ratio = 2 * (part(bad, held * share) + part(held - bad, held * (1 - share)))
    return np.sqrt(1 + np.where(bad > held * share, np.maximum(ratio - CHANCE, 0), 0))


def texts_with(docs: DataFrame, text: str, number: dict[str, int]) -> np.ndarray:
    """In how many of all texts each known word occurs."""
    known = docs.sparkSession.sparkContext.broadcast(number)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = known.value
        held = np.zeros(len(number) + 1, int)  # the last place counts unknown words
        for frame in frames:
            for content in frame["text"]:
                words = set(WORD.findall((content or "").lower()))
                held[np.fromiter(map(number.get, words, repeat(-1)), int, len(words))] += 1
        found = np.flatnonzero(held[:-1])
        yield pd.DataFrame({"term": found, "n": held[found]})

    totals = docs.select(F.col(text).alias("text")).mapInPandas(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    totals = totals.toPandas()  # one row at most for each word of the examples
    held = np.zeros(len(number), int)
    held[totals["term"].to_numpy(int)] = totals["n"]
    return held


def score_texts(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``score``, ``predicted`` and ``evidence`` (ids of the examples that voted) of every row of ``docs``.

    ``labels`` has ``id`` and ``toxic`` (0 or 1) of the rows to learn from; a document labelled more than once
    counts as toxic if any label says so, and NULL labels are ignored. Up to EXAMPLES labelled documents are
    used. NULL and empty texts get the share of toxic examples. Without labels every score is 0.
    """
    marks = labels.where(F.col("toxic").isNotNull()).groupBy(id).agg(F.max("toxic").cast("bigint").alias("toxic"))
    marks = docs.select(id).distinct().join(marks, id)
    marks = written(marks.orderBy(F.xxhash64(id), id).limit(EXAMPLES), "labelled")
    kind = docs.schema[id].dataType.simpleString()
    texts = docs.select(id, F.col(text).alias("__text"))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(words=[dict(words_in(content)) for content in frame.pop("__text")])

    examples = texts.join(F.broadcast(marks), id).dropDuplicates([id]).select(id, "toxic", "__text")
    examples = examples.mapInPandas(count, f"`{id}` {kind}, toxic bigint, words map<string,bigint>").collect()  # up to EXAMPLES rows
    counts, toxic = [row["words"] for row in examples], [int(row["toxic"] > 0) for row in examples]
    number = {word: place for place, word in enumerate(sorted(set().union(*counts)))}
    idf = np.log(1 + docs.count() / np.maximum(texts_with(docs, text, number), 1))
    index = ExampleIndex(counts, toxic, [row[id] for row in examples], number, idf * toxic_emphasis(counts, toxic, number))
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts, found = frame.pop("__text"), []
            for at in range(0, len(frame), TEXTS_AT_ONCE):
                found += shared.value.score([words_in(content) for content in texts[at : at + TEXTS_AT_ONCE]])
            frame["score"], frame["evidence"] = [s for s, _ in found], [e for _, e in found]
            frame["predicted"] = (frame["score"] >= THRESHOLD).astype("int32")
            yield frame[[id, "score", "predicted", "evidence"]]

    return texts.mapInPandas(score, f"`{id}` {kind}, score double, predicted int, evidence array<{kind}>")
