"""Language identification on made-up languages, each with syllables of its own."""

import numpy as np

from lodestar.llm import languages

SYLLABLES = {"aa": ["ka", "to", "ri", "sen"], "bb": ["öl", "ung", "ach", "eit"], "cc": ["ция", "ого", "ста", "мен"]}
DOCS = "doc_id bigint, text string, lang string, score string"


def _text(rng, lang, words=60):
    return " ".join("".join(rng.choice(SYLLABLES[lang], 3)) for _ in range(words))


def _found(spark, rows, known):
    names, table = languages.learn_languages(spark.createDataFrame(known, DOCS))
    docs = spark.createDataFrame([(i, t, None, "kept apart") for i, t in rows], DOCS)
    return {r.doc_id: r for r in languages.identify_languages(docs, names, table).collect()}


def test_held_out_texts_and_odd_rows(spark):
    rng = np.random.default_rng(6)
    known = [(i, _text(rng, lang), lang, None) for i, lang in enumerate([*SYLLABLES] * 20)] + [(90, None, "aa", None), (91, "x", None, None)]
    rows = [(i, _text(rng, lang)) for i, lang in enumerate([*SYLLABLES] * 20)]
    long = _text(rng, "bb", 1000) * 60  # longer than what is worked on at once
    rows += [(100, None), (101, ""), (102, "12 + 3 = 15!"), (103, long), (104, "KATORI tosen"), (105, _text(rng, "aa", 40) + " " + _text(rng, "cc", 80))]
    found = _found(spark, rows, known)
    assert all(found[i].lang_pred == lang for i, lang in enumerate([*SYLLABLES] * 20))
    assert all((found[i].lang_pred, found[i].score) == ("und", 0.0) for i in (100, 101, 102))
    assert found[103].lang_pred == "bb" and found[103].score > 0.99 and found[104].lang_pred == "aa"
    shares = found[105].languages  # two languages, in proportion to their parts
    assert set(shares) == {"aa", "cc"} and found[105].lang_pred == "cc" and 0.25 < shares["aa"] < 0.42
    assert all(0 <= r.score <= 1 for r in found.values()) and set(found[0].languages) == {"aa"}


def test_without_anything_to_learn_from(spark):
    assert _found(spark, [(1, "word")], [])[1].lang_pred == "und"
    assert _found(spark, [], [(1, "word", "aa", None)]) == {}


def test_expectation_maximisation_finds_the_best_shares():
    rng = np.random.default_rng(2)
    likelihoods = rng.normal(0, 1, (40, 2))
    shares, _ = languages.mixtures(likelihoods, np.array([0]), np.ones((1, 2)))
    grid = np.linspace(0.001, 0.999, 999)
    # the made-up passage of the smoothing adds half a count to each language
    scores = [np.log(np.exp(likelihoods) @ [g, 1 - g]).sum() + (np.log(g) + np.log(1 - g)) / 2 for g in grid]
    assert abs(shares[0, 0] - grid[np.argmax(scores)]) < 0.03
