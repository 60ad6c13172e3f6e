"""The filter audit against a plain walk through every order."""

from itertools import permutations

import numpy as np

from lodestar.llm import filter_audit

DOCS = "doc_id bigint, text string, part string, A string"


def _failures(spark, rows):
    frame = filter_audit.text_failures(spark.createDataFrame([(i, t, "x", "kept apart") for i, t in rows], DOCS)).collect()
    return sorted(((r.doc_id, "".join(f for f in "ABCDE" if r[f])) for r in frame), key=str)


def test_filters_at_their_limits(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:199])),
        (3, " ".join(words[:100] * 2)),  # just half of the words are distinct
        (4, " ".join(words[:99] * 2 + ["w1", "w2"])),
        (5, "A" * 3 + " " + "é" * 96),  # 3% capitals are allowed
        (6, "A" * 4 + " " + "é" * 95),
        (7, "a & b"),
        (8, " ".join(words)), (8, " ".join(words)),  # repeated rows copy document 1, not each other
        (9, None), (10, ""), (None, "new"), (11, "new"), (12, "É É É"),
        (13, "long " * 300_000),
    ]
    assert _failures(spark, rows) == sorted([
        (1, ""), (2, "A"), (3, ""), (4, "B"), (5, "A"), (6, "AC"), (7, "AD"), (8, "E"), (8, "E"), (9, "A"), (10, "AE"), (11, "A"),
        (12, "A"), (13, "B"), (None, "AE")], key=str)
    assert _failures(spark, []) == []


def _plain_audit(rows, filters):
    parts, orders = {r[0] or "" for r in rows}, ["".join(o) for o in permutations(filters)]
    counts = {(p, o, s): dict.fromkeys(filter_audit.COUNTS, 0) for p in parts for o in orders for s in range(1, len(filters) + 1)}
    for part, failed, good, toxic in rows:
        for order in orders:
            at = next((i for i, f in enumerate(order, 1) if f in failed), len(order) + 1)
            for step, f in enumerate(order, 1):
                row = counts[part or "", order, step]
                row["kept"] += at > step
                row["removed"] += at == step
                row["redundant"] += f in failed and at < step
                row["unique_fails"] += failed == f
                row["good_lost"] += at == step and good is True
                row["toxic_lost"] += at == step and toxic is True
    for (part, order, step), row in counts.items():
        row["shapley"] = sum(r["removed"] for (p, o, s), r in counts.items() if p == part and o[s - 1] == order[step - 1])
    return {key: tuple(row.values()) for key, row in counts.items()}


def test_counts_equal_a_walk_through_every_order(spark):
    rng = np.random.default_rng(4)
    rows = [(["en", "de", None, ""][rng.integers(4)], "".join(f for f in "PQR" if rng.random() < 0.4), [True, False, None][rng.integers(3)],
             [True, None][rng.integers(2)]) for _ in range(200)]
    docs = spark.createDataFrame([(p, *[f in failed or None for f in "PQR"], g, t) for p, failed, g, t in rows],
                                 "part string, P boolean, Q boolean, R boolean, good boolean, toxic boolean")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit(docs, "PQR").collect()}
    assert got == _plain_audit(rows, "PQR")
    assert filter_audit.audit(docs.limit(0), "PQR").count() == 0
