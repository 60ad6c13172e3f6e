"""Reference SQL (DuckDB dialect) for the cell-table jobs over ``cells`` and
``people_changes``. Row rendering decodes text with replacement characters, which
DuckDB lacks, so it is checked against a plain-Python rendering in the tests."""

_VISIBLE = """
SELECT row_key, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS r FROM cells) t
WHERE r = 1
"""

_KEYS = "SELECT DISTINCT encode(CAST(id AS VARCHAR)) AS row_key FROM people_changes"

VISIBLE_CELLS = _VISIBLE

CELL_GET = f"""
SELECT v.row_key, v.family, v.qualifier, v.value FROM ({_VISIBLE}) v
WHERE v.row_key IN ({_KEYS})
"""

CELL_DELETE = f"""
SELECT row_key, family, qualifier, value, version FROM cells WHERE row_key NOT IN ({_KEYS})
"""

COUNTER_TOTALS = f"""
WITH c AS (SELECT row_key, ('0x' || hex(value))::UBIGINT AS u FROM ({_VISIBLE}) v
           WHERE qualifier = encode('counter') AND octet_length(value) = 8)
SELECT row_key, CAST(sum(CASE WHEN u >= 9223372036854775808 THEN CAST(u AS HUGEINT) - 18446744073709551616
                              ELSE CAST(u AS HUGEINT) END) AS BIGINT) AS total
FROM c GROUP BY row_key
"""

REFERENCE_SQL = {
    "visible_cells": VISIBLE_CELLS,
    "cell_get": CELL_GET,
    "cell_delete": CELL_DELETE,
    "counter_totals": COUNTER_TOTALS,
}
