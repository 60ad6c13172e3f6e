"""Reference SQL (DuckDB dialect) for the pipe-text jobs over ``pipe_lines``,
``cells`` and ``people``."""

# Tokens between literal '|', trailing empty tokens dropped, '' giving one empty token.
_TOKEN_LISTS = """
SELECT line_no, value,
  CASE WHEN value = '' THEN ['']
       WHEN regexp_replace(value, '\\|+$', '') = '' THEN CAST([] AS VARCHAR[])
       ELSE string_split(regexp_replace(value, '\\|+$', ''), '|') END AS toks
FROM pipe_lines
"""

PIPE_TOKENS = f"""
SELECT line_no, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token
FROM ({_TOKEN_LISTS}) t
"""

WORD_COUNT = f"SELECT token AS word, CAST(count(*) AS BIGINT) AS n FROM ({PIPE_TOKENS}) t GROUP BY token"

CHARACTER_COUNT = """
SELECT word, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT unnest(CASE WHEN value = '' THEN [''] ELSE list_transform(range(1, length(value) + 1), lambda i: substr(value, i, 1)) END) AS word
  FROM pipe_lines) t
GROUP BY word
"""

TOKEN_IDS = f"""
SELECT CAST(row_number() OVER (ORDER BY line_no, pos) - 1 AS BIGINT) AS id, token FROM ({PIPE_TOKENS}) t
"""

PAIR_TEXT_WRITE = f"SELECT '(' || word || ',' || CAST(n AS VARCHAR) || ')' AS value FROM ({WORD_COUNT}) w"

VALUE_INSERT = "SELECT value AS name, 'abcd' AS value FROM pipe_lines"

TOKENS_TO_CELLS = f"""
SELECT DISTINCT encode('1') AS row_key, encode('f') AS family, encode(token) AS qualifier, encode('1') AS value
FROM ({PIPE_TOKENS}) t
"""

TOKEN_CELL_PUT = f"""
WITH puts AS ({TOKENS_TO_CELLS}),
stored AS (SELECT row_key, family, qualifier, arg_max(value, version) AS value FROM cells
           GROUP BY row_key, family, qualifier)
SELECT row_key, family, qualifier, value FROM puts
UNION ALL
SELECT s.row_key, s.family, s.qualifier, s.value FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM puts p WHERE p.row_key = s.row_key AND p.family = s.family
                  AND p.qualifier = s.qualifier)
"""

TOKEN_PEOPLE_INGEST = f"""
WITH w AS ({TOKEN_IDS})
SELECT w.id, w.token AS name, timezone('UTC', p.birth_date) AS birth_date FROM w LEFT JOIN people p ON p.id = w.id
UNION ALL
SELECT id, name, timezone('UTC', birth_date) AS birth_date FROM people WHERE id NOT IN (SELECT id FROM w)
"""

REFERENCE_SQL = {
    "pipe_tokens": PIPE_TOKENS,
    "word_count": WORD_COUNT,
    "character_count": CHARACTER_COUNT,
    "token_ids": TOKEN_IDS,
    "pair_text_write": PAIR_TEXT_WRITE,
    "value_insert": VALUE_INSERT,
    "tokens_to_cells": TOKENS_TO_CELLS,
    "token_cell_put": TOKEN_CELL_PUT,
    "token_people_ingest": TOKEN_PEOPLE_INGEST,
}
