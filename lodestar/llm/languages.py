"""Language identification for texts that may hold several languages.

Each language has the frequencies of its letter triples. A text is a mixture: every passage is in one language,
and expectation-maximisation finds the share of each language that explains the passages best. More languages
always explain more, so the set is chosen by likelihood less a penalty for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
EXAMPLES = 20_000  # texts of each language to learn from, about; taken by a hash of the text
TRIPLES = 1 << 16  # letter triples are told apart by a hash
PASSAGE = 64  # letter triples in a passage
OVERLAP = 3  # each letter is in three triples, which therefore count a third each
SMOOTHING = 0.1
STEPS = 12
PENALTY = 2.0  # what another language must add to the log-likelihood, beside half the logarithm of the passages
TEXT_AT_ONCE = 1 << 18


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letter_triples(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed triple around each letter of the texts, and the text that holds it.

    Case doesn't matter, and all that is no letter counts as space.
    """
    texts = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    is_letter = letters()[codes]
    plain = np.where(is_letter, codes, 32).astype(np.uint32)
    at = np.flatnonzero(is_letter)
    triple = plain[at - 1] * np.uint32(0x9E3779B1) ^ plain[at] * np.uint32(0x85EBCA77) ^ plain[at + 1] * np.uint32(0xC2B2AE3D)
    triple = (triple ^ triple >> np.uint32(15)) * np.uint32(0x27D4EB2F)
    starts = np.cumsum([0, *map(len, texts)])
    owner = np.searchsorted(starts, at, side="right") - 1
    return triple >> np.uint32(16), owner


def some_at_once(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """The texts in runs of about TEXT_AT_ONCE characters, with the number of the first. A longer text comes in parts."""
    run, first, size = [], 0, 0
    for i, text in enumerate(texts):
        for at in range(0, len(text or "") or 1, TEXT_AT_ONCE):
            part = (text or "")[at : at + TEXT_AT_ONCE]
            if at or size + len(part) > TEXT_AT_ONCE:
                if run:
                    yield first, run
                run, first, size = [], i, 0
            run.append(part)
            size += len(part)
    if run:
        yield first, run


def learn_languages(docs: DataFrame, lang: str = "lang", text: str = "text", examples: int = EXAMPLES) -> tuple[list[str], np.ndarray]:
    """The languages in order and the log-frequency of each triple, (triples x languages).

    ``docs`` are texts of known language; rows without one are ignored. The table has a fixed size per language.
    """
    known = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}  # a row for each language
    names = sorted(sizes)
    if not names:
        return [], np.zeros((TRIPLES, 0), "f4")
    share = F.create_map(*[F.lit(x) for name in names for x in (name, min(1.0, examples / sizes[name]))])
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros((len(names), TRIPLES), np.int64)
        for frame in frames:
            for name, texts in frame.groupby("lang")["text"]:
                for _, run in some_at_once(texts.tolist()):
                    held[names.index(name)] += np.bincount(letter_triples(run)[0], minlength=TRIPLES)
        of, triple = np.nonzero(held)
        yield pd.DataFrame({"of": of, "triple": triple, "n": held[of, triple]})

    rows = chosen.mapInPandas(count, "of int, triple int, n bigint").groupBy("of", "triple").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((TRIPLES, len(names)), SMOOTHING)
    counts[rows["triple"].to_numpy(), rows["of"].to_numpy()] += rows["n"].to_numpy()
    return names, np.log(counts / counts.sum(0)).astype("f4")


def mixtures(likelihoods: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares and log-likelihood of each text, by expectation-maximisation over its passages.

    ``likelihoods`` are logarithms, (passages x languages); a text's passages begin at ``starts``. Languages that are
    not ``allowed``, (texts x languages), keep the share 0.
    """
    lengths = np.diff(np.r_[starts, len(likelihoods)])
    highest = likelihoods.max(1, keepdims=True)
    parts = np.exp(likelihoods - highest)
    shares = allowed / allowed.sum(1, keepdims=True)
    for _ in range(STEPS):
        joint = np.repeat(shares, lengths, axis=0) * parts
        joint /= np.maximum(joint.sum(1, keepdims=True), 1e-300)
        # A made-up passage in equal parts of all allowed languages keeps shares of short texts from 0 and 1.
        shares = (np.add.reduceat(joint, starts) + allowed / allowed.sum(1, keepdims=True)) / (lengths + 1)[:, None]
    explained = (np.repeat(shares, lengths, axis=0) * parts).sum(1)
    return shares, np.add.reduceat(np.log(np.maximum(explained, 1e-300)) + highest[:, 0], starts)


def choose_languages(likelihoods: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shares of each text's languages, (texts x languages), and what they would be with all languages.

    The set of languages has the highest penalised likelihood. Sets grow by one language at a time, in the order of the shares that the languages have if all are allowed.
    """
    n_texts, n = len(starts), likelihoods.shape[1]
    lengths = np.diff(np.r_[starts, len(likelihoods)])
    price = PENALTY + np.log(lengths) / 2
    shares, _ = mixtures(likelihoods, starts, np.ones((n_texts, n)))
    rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    best, score = mixtures(likelihoods, starts, (rank < 1).astype(float))
    growing = np.ones(n_texts, bool)
    for size in range(2, n + 1):
        # Another language must have a part in the text at all.
        growing &= (shares * (rank == size - 1)).sum(1) * (lengths + 1) > 1 / n + 0.01
        if not growing.any():
            break
        more, new = mixtures(likelihoods, starts, (rank < size).astype(float))
        growing &= new > score + price
        best[growing], score[growing] = more[growing], new[growing]
    return best, shares


def passage_likelihoods(texts: list[str | None], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log-likelihoods of all passages in each language, and the text of each; texts without letters have none."""
    rows, owners = [np.zeros((0, table.shape[1]))], [np.zeros(0, np.int64)]
    for first, run in some_at_once(texts):
        triples, owner = letter_triples(run)
        if len(triples):
            place = np.arange(len(owner)) - np.searchsorted(owner, owner)
            starts = np.flatnonzero(place % PASSAGE == 0)
            rows.append(np.add.reduceat(table[triples], starts, dtype=float) / OVERLAP)
            owners.append(owner[starts] + first)
    return np.concatenate(rows), np.concatenate(owners)


def identify_languages(docs: DataFrame, names: list[str], table: np.ndarray, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``lang_pred``, ``score`` and ``languages`` (the share of each language found) of every row of ``docs``.

    ``lang_pred`` has the largest share, and of equal ones is the first by name. ``score`` is its share if all
    languages may take part. Without letters or known languages, a text is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def identify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [(UNKNOWN, 0.0, {})] * len(frame)
            likelihoods, owners = passage_likelihoods(frame.pop("__text").tolist(), shared.value)
            if len(owners) and names:
                of, starts = np.unique(owners, return_index=True)
                best, open_shares = choose_languages(likelihoods, starts)
                for i, own, among_all in zip(of, best, open_shares):
                    first = int(own.argmax())
                    found[i] = names[first], float(among_all[first]), {names[j]: float(own[j]) for j in np.flatnonzero(own)}
            yield frame.assign(**{name: [f[j] for f in found] for j, name in enumerate(("lang_pred", "score", "languages"))})

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(id, F.col(text).alias("__text")).mapInPandas(
        identify, f"`{id}` {kind}, lang_pred string, score double, languages map<string,double>")
