import math
import random

from lodestar.operators import similarity as sim
from lodestar.operators import terms

VECTORS = "vec_id bigint, features map<string, double>"


def test_norms_and_cosines(spark):
    vectors = spark.createDataFrame([(1, {"x": 3.0, "y": 4.0}), (2, {"x": 1.0}), (3, {"z": 1.0}), (4, {"x": 0.0}),
                                     (5, {}), (6, None)], VECTORS)
    norms = dict(sim.vector_norms(vectors).collect())
    assert norms == {1: 5.0, 2: 1.0, 3: 1.0, 4: 0.0, 5: 0.0, 6: 0.0}
    pairs = {(r.left_id, r.right_id): r.cosine for r in sim.cosine_pairs(vectors).collect()}
    assert pairs == {(1, 2): 0.6, (1, 4): None, (2, 4): None}
    requested = spark.createDataFrame([(1, 2), (1, 3), (1, 4)], "left_id bigint, right_id bigint")
    explicit = {(r.left_id, r.right_id): r.cosine for r in sim.cosine_with_pairs(vectors, vectors, requested).collect()}
    assert explicit == {(1, 2): 0.6, (1, 3): 0.0, (1, 4): None}


def _brute_force(rows):
    out = {}
    for a, fa in rows:
        for b, fb in rows:
            if a < b and set(fa) & set(fb):
                dot = sum(fa[k] * fb[k] for k in set(fa) & set(fb))
                na, nb = math.sqrt(sum(w * w for w in fa.values())), math.sqrt(sum(w * w for w in fb.values()))
                out[(a, b)] = None if na * nb == 0 else max(-1.0, min(1.0, dot / (na * nb)))
    return out


def test_hot_features_split_into_blocks_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(60):
        feats = {"t0": rng.choice([0.0, 1.0, -2.0])} if i % 3 else {}
        feats.update({f"f{rng.randrange(8)}": rng.uniform(-1, 3) for _ in range(rng.randrange(4))})
        rows.append((i, feats))
    vectors = spark.createDataFrame(rows, VECTORS)
    expected = _brute_force(rows)
    for block_rows in (4, 1000):
        got = {(r.left_id, r.right_id): r.cosine for r in sim.cosine_pairs(vectors, block_rows=block_rows).collect()}
        assert got.keys() == expected.keys()
        for key, value in expected.items():
            assert (value is None and got[key] is None) or abs(got[key] - value) < 1e-9


def test_top_similar_ranks_by_cosine_then_id(spark):
    pairs = spark.createDataFrame([(1, 2, 0.5), (1, 3, 0.5), (1, 4, 0.9), (2, 3, None)],
                                  "left_id bigint, right_id bigint, cosine double")
    got = [(r.vec_id, r.rank, r.other_id) for r in sim.top_similar(pairs, k=2).orderBy("vec_id", "rank").collect()]
    assert got == [(1, 1, 4), (1, 2, 2), (2, 1, 1), (3, 1, 1), (4, 1, 1)]


def test_term_flags(spark):
    df = spark.createDataFrame([("b", "true"), ("b", "TRUE"), ("b", "true"), ("a", "yes"), ("a", " true"),
                                (None, "True"), ("c", None)], "term string, flag string")
    ordered = terms.term_flag_order(terms.term_flag_counts(df)).orderBy("pos").collect()
    assert [tuple(r) for r in ordered] == [(1, "b", True, 3), (2, None, True, 1), (3, "a", False, 2),
                                           (4, "c", False, 1)]


def test_cosine_is_symmetric_and_bounded_on_odd_tables(spark, data_root):
    import os

    vectors = spark.read.parquet(os.path.join(data_root, "odd", "sparse_vectors.parquet"))
    pairs = sim.cosine_pairs(vectors)
    swapped = pairs.selectExpr("right_id AS left_id", "left_id AS right_id")
    there = {(r.left_id, r.right_id): r.cosine for r in sim.cosine_with_pairs(vectors, vectors, pairs).collect()}
    back = {(r.right_id, r.left_id): r.cosine for r in sim.cosine_with_pairs(vectors, vectors, swapped).collect()}
    assert there.keys() == back.keys()
    for key, value in there.items():
        assert (value is None and back[key] is None) or abs(value - back[key]) < 1e-12
        assert value is None or -1.0 <= value <= 1.0
