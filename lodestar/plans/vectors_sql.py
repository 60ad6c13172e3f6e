"""Reference SQL (DuckDB dialect) for the sparse-vector and term jobs over
``sparse_vectors`` and ``flagged_terms``."""

_NORMS = """
SELECT vec_id, sqrt(coalesce(list_sum(list_transform(map_values(features), lambda w: w * w)), 0.0)) AS norm
FROM sparse_vectors
"""

_ENTRIES = """
SELECT vec_id, unnest(map_keys(features)) AS feature, unnest(map_values(features)) AS weight FROM sparse_vectors
"""

VECTOR_NORMS = _NORMS

_COSINES = f"""
WITH e AS ({_ENTRIES}),
n_exact AS (SELECT vec_id, sqrt(coalesce(list_sum(list_transform(map_values(features), lambda w: w * w)), 0.0)) AS norm
            FROM sparse_vectors),
d AS (SELECT l.vec_id AS left_id, r.vec_id AS right_id, sum(l.weight * r.weight ORDER BY l.feature) AS dot
      FROM e l JOIN e r ON l.feature = r.feature AND l.vec_id < r.vec_id GROUP BY l.vec_id, r.vec_id)
SELECT d.left_id, d.right_id,
       CASE WHEN nl.norm * nr.norm = 0 THEN NULL
            ELSE greatest(-1.0, least(1.0, d.dot / (nl.norm * nr.norm))) END AS cosine
FROM d JOIN n_exact nl ON nl.vec_id = d.left_id JOIN n_exact nr ON nr.vec_id = d.right_id
"""

COSINE_PAIRS = f"SELECT left_id, right_id, round(cosine, 10) AS cosine FROM ({_COSINES}) c"

VECTOR_TOP_SIMILAR = f"""
WITH p AS ({_COSINES}),
b AS (SELECT left_id AS vec_id, right_id AS other_id, cosine FROM p WHERE cosine IS NOT NULL
      UNION ALL SELECT right_id, left_id, cosine FROM p WHERE cosine IS NOT NULL)
SELECT vec_id, CAST(rank AS INTEGER) AS rank, other_id, cosine FROM (
  SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY cosine DESC, other_id) AS rank FROM b) r
WHERE rank <= 10
"""

TERM_FLAG_COUNTS = """
SELECT term, coalesce(lower(flag) = 'true', false) AS flag, CAST(count(*) AS BIGINT) AS n
FROM flagged_terms GROUP BY term, coalesce(lower(flag) = 'true', false)
"""

TERM_FLAG_ORDER = f"""
SELECT CAST(row_number() OVER (ORDER BY flag DESC, term ASC NULLS LAST) AS BIGINT) AS pos, term, flag, n
FROM ({TERM_FLAG_COUNTS}) c
"""

REFERENCE_SQL = {
    "vector_norms": VECTOR_NORMS,
    "cosine_pairs": COSINE_PAIRS,
    "vector_top_similar": VECTOR_TOP_SIMILAR,
    "term_flag_counts": TERM_FLAG_COUNTS,
    "term_flag_order": TERM_FLAG_ORDER,
}
