"""Reference SQL (DuckDB dialect) for the people jobs over ``people`` and ``people_changes``."""

PEOPLE_UPSERT = """
WITH w AS (SELECT id, name FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_seq DESC) AS r
    FROM people_changes) t WHERE r = 1)
SELECT p.id, CASE WHEN w.id IS NOT NULL THEN w.name ELSE p.name END AS name, timezone('UTC', p.birth_date) AS birth_date
FROM people p LEFT JOIN w ON p.id = w.id
UNION ALL
SELECT w.id, w.name, CAST(NULL AS TIMESTAMP) AS birth_date FROM w WHERE w.id NOT IN (SELECT id FROM people)
"""

PEOPLE_BY_NAME = "SELECT id FROM people WHERE name = 'Anna'"

PEOPLE_EXPORT_TEXT = """
SELECT id, '{id: ' || CAST(id AS VARCHAR) || ', name: ' || coalesce(name, 'null') || ', birth_date: '
       || coalesce(strftime(timezone('UTC', birth_date), '%Y-%m-%dT%H:%M:%SZ'), 'null') || '}' AS value
FROM people
"""

PEOPLE_HISTORY = """
WITH c AS (SELECT id, name, timezone('UTC', changed_at) AS since FROM people_changes
           QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_seq DESC) = 1),
a AS (SELECT id, name, CAST(NULL AS TIMESTAMP) AS since FROM people UNION ALL SELECT * FROM c),
s AS (SELECT * FROM a WINDOW w AS (PARTITION BY id ORDER BY since NULLS FIRST)
      QUALIFY row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w)
SELECT id, name, since AS valid_from, lead(since) OVER (PARTITION BY id ORDER BY since NULLS FIRST) AS valid_to FROM s
"""

REFERENCE_SQL = {
    "people_history": PEOPLE_HISTORY,
    "people_upsert": PEOPLE_UPSERT,
    "people_by_name": PEOPLE_BY_NAME,
    "people_export_text": PEOPLE_EXPORT_TEXT,
}
