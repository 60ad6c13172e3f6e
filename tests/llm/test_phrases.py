"""Phrase mining against plain counting."""

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.llm import phrases

DOCS = "doc_id bigint, lang string, text string, n string"


def _plain(rows, least, most_words, top):
    counts, totals, found = defaultdict(Counter), Counter(), []
    for group, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[group or "und"] += len(words)
            for k in range(1, most_words + 1):
                counts[group or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for group, times in counts.items():
        kept, longer = {p: a for p, a in times.items() if a >= least and len(p) > 1}, Counter()
        for p, a in kept.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i:i + k]] = max(longer[p[i:i + k]], a)
        ranked = []
        for p, a in kept.items():
            if 100 * longer[p] < 50 * a:
                score, k = min((10**6 * a * a // (times[p[:k]] * times[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), times[p[:k]], times[p[k:]]))
        found += [(group, i, p.decode(), -a, l, r, totals[group], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


def _rows():
    rng = np.random.default_rng(8)
    vocabulary = ["red", "Blue", "ÉT", "ét", "x\x0by", "漢字", "no,", "a\tb", "\x00", "end.", " ", "of", "the"]
    rows = [(["en", "de", None, "und"][i % 4], " ".join(rng.choice(vocabulary, 120))) for i in range(30)]
    # a frequent phrase, repeated rows, odd gaps, nothing at all, and a long text
    rows += [("en", "hot  \t phrase here! ")] * 40 + [("en", None), ("de", ""), (None, " \n, ")]
    return [*rows, ("de", "one two three " * 400 + "q" * 5000 + " one two")]


def test_phrases_of_a_long_text_need_little_memory():
    finder = phrases.PhraseFinder(3)
    text = "some words of a long text " * 80_000
    tracemalloc.start()
    for part, end in finder.parts([text]):
        finder.phrases(part, end, 0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * len(text)


@pytest.mark.parametrize("most_words", [2, 3, 4])
@pytest.mark.parametrize("at_once", [97, 1 << 20])  # also with phrases across the ends of parts
def test_equals_plain_counting(spark, monkeypatch, most_words, at_once):
    finder = phrases.PhraseFinder(most_words)
    monkeypatch.setattr(phrases, "TEXT_AT_ONCE", at_once)
    texts = [t for _, t in _rows()]
    places = Counter()
    for text, end in finder.parts(texts):
        low, high, _ = finder.phrases(text, end, 0)
        places.update(text[a:b].decode() for a, b in zip(low, high))
    expected = Counter()
    for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), "\n".join(t or "" for t in texts))):
        words = re.findall(r"[^ \t]+", piece)
        expected.update(" ".join(words[i:i + k]) for k in range(1, most_words + 1) for i in range(len(words) - k + 1))
    assert places == expected


def test_collocations_equal_plain_counting(spark):
    rows = _rows()
    docs = spark.createDataFrame([(1, g, t, "kept apart") for g, t in rows], DOCS).repartition(5)
    for least, most_words, top in ((10, 3, 2000), (3, 4, 7)):
        got = phrases.collocations(docs, least=least, most_words=most_words, top=top)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(tuple(r) for r in got.collect()) == _plain(rows, least, most_words, top)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    big = 3_000_000_001
    row = spark.range(1).select(phrases.cut_score(*[F.lit(big + i) for i in range(3)]).alias("score")).first()
    assert row.score == 10**6 * big * big // ((big + 1) * (big + 2))
