"""Reference SQL (DuckDB dialect) for the cluster-series jobs over ``monitor_status``."""

_FIELDS = ("message, log_version, log_timestamp, path, host, type, date, time, mon, ip, pgmap, pgs, data, used, "
           "unused, total, rd, wr, ops")

DOCUMENT_SCAN = f"SELECT {_FIELDS} FROM monitor_status"

STATUS_MESSAGES = "SELECT message FROM monitor_status WHERE message IS NOT NULL AND contains(message, 'op/s')"

_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

STATUS_OBSERVATIONS = f"""
SELECT TRY_CAST(t[1] || ' ' || t[2] AS TIMESTAMP) AS ts,
       CAST(try_strptime(t[1], '%Y-%m-%d') AS DATE) AS day,
       t[3] AS monitor,
       CAST(t[len(t) - 4] AS DOUBLE) AS metric,
       t[len(t) - 3] AS unit
FROM (SELECT string_split(rtrim(message, ' '), ' ') AS t FROM monitor_status
      WHERE message IS NOT NULL AND contains(message, 'op/s')) m
WHERE len(t) >= 5 AND try_strptime(t[1], '%Y-%m-%d') IS NOT NULL AND regexp_full_match(t[len(t) - 4], '{_DECIMAL}')
"""

_DAYS = "SELECT CAST(d AS DATE) AS day FROM range(DATE '2016-01-25', DATE '2016-01-28', INTERVAL 1 DAY) r(d)"

DAILY_INDEX = f"""
SELECT m.monitor, d.day FROM (SELECT DISTINCT monitor FROM ({STATUS_OBSERVATIONS}) o) m, ({_DAYS}) d
"""

_SLOTS = f"""
SELECT monitor, day, metric AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY monitor, day ORDER BY ts DESC NULLS LAST, metric DESC) AS r
  FROM ({STATUS_OBSERVATIONS}) o WHERE day BETWEEN DATE '2016-01-25' AND DATE '2016-01-27') t
WHERE r = 1
"""

MONITOR_SERIES_LONG = f"""
SELECT i.monitor, i.day, s.value FROM ({DAILY_INDEX}) i LEFT JOIN ({_SLOTS}) s ON i.monitor = s.monitor AND i.day = s.day
"""

MONITOR_SERIES = f"""
SELECT monitor, list(value ORDER BY day) AS "values" FROM ({MONITOR_SERIES_LONG}) l GROUP BY monitor
"""

MONITOR_GAPS = f"SELECT monitor, day FROM ({MONITOR_SERIES_LONG}) l WHERE value IS NULL"

SERIES_COUNT = f"SELECT CAST(count(DISTINCT monitor) AS BIGINT) AS n FROM ({STATUS_OBSERVATIONS}) o"

DISTINCT_SERIES_COUNT = f"""
SELECT CAST(count(*) AS BIGINT) AS n FROM (SELECT DISTINCT "values" FROM ({MONITOR_SERIES}) s) d
"""

MONITOR_WRITE_SPIKES = """
WITH m AS (SELECT string_split(message, ' ') AS t FROM monitor_status WHERE message IS NOT NULL),
r AS (SELECT t[3] AS monitor, CAST(try_strptime(t[1], '%Y-%m-%d') AS DATE) AS day,
             CAST(t[i - 2] AS DOUBLE) * CASE t[i - 1] WHEN 'B/s' THEN 1 WHEN 'kB/s' THEN 1024 ELSE 1048576 END AS rate
      FROM (SELECT t, list_position(t, 'wr,') AS i FROM m) p
      WHERE i > 2 AND t[i - 1] IN ('B/s', 'kB/s', 'MB/s') AND regexp_full_match(t[i - 2], '[0-9]+')),
k AS (SELECT monitor, day, max(rate) AS peak FROM r WHERE day IS NOT NULL GROUP BY monitor, day),
b AS (SELECT k.monitor, k.day, k.peak, median(e.peak) AS baseline
      FROM k LEFT JOIN k e ON e.monitor = k.monitor AND e.day BETWEEN k.day - 7 AND k.day - 1
      GROUP BY k.monitor, k.day, k.peak)
SELECT monitor, day, peak, baseline, peak > 3 * baseline AS spike FROM b
"""

STORAGE_OUTLOOK = """
WITH r AS (SELECT mon AS monitor, CAST(date AS DATE) AS day, CAST(used AS BIGINT) AS used_gb,
                  CAST(total AS BIGINT) AS total_gb, CAST(date || ' ' || time AS TIMESTAMP) AS moment
           FROM monitor_status
           WHERE mon IS NOT NULL AND regexp_full_match(used, '[0-9]{1,18}') AND regexp_full_match(total, '[0-9]{1,18}')
             AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')
             AND TRY_CAST(date || ' ' || time AS TIMESTAMP) IS NOT NULL),
l AS (SELECT monitor, day, used_gb, total_gb FROM r
      QUALIFY row_number() OVER (PARTITION BY monitor, day ORDER BY moment DESC, used_gb DESC, total_gb DESC) = 1),
s AS (SELECT l.monitor, l.day, l.used_gb, l.total_gb, count(*) AS n, sum(e.used_gb) AS sy, sum(e.day - l.day) AS sx,
             sum(e.used_gb * (e.day - l.day)) AS sxy, sum((e.day - l.day) * (e.day - l.day)) AS sxx
      FROM l JOIN l e ON e.monitor = l.monitor AND e.day BETWEEN l.day - 29 AND l.day
      GROUP BY l.monitor, l.day, l.used_gb, l.total_gb),
g AS (SELECT monitor, day, used_gb, total_gb,
             CASE WHEN n > 1 THEN CAST(n * sxy - sx * sy AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) END AS growth_gb FROM s)
SELECT monitor, day, used_gb, total_gb, growth_gb,
       CASE WHEN growth_gb > 0.001 THEN (total_gb - used_gb) / growth_gb END AS days_left FROM g
"""

REFERENCE_SQL = {
    "monitor_write_spikes": MONITOR_WRITE_SPIKES,
    "storage_outlook": STORAGE_OUTLOOK,
    "document_scan": DOCUMENT_SCAN,
    "status_messages": STATUS_MESSAGES,
    "status_observations": STATUS_OBSERVATIONS,
    "daily_index": DAILY_INDEX,
    "monitor_series": MONITOR_SERIES,
    "monitor_series_long": MONITOR_SERIES_LONG,
    "monitor_gaps": MONITOR_GAPS,
    "series_count": SERIES_COUNT,
    "distinct_series_count": DISTINCT_SERIES_COUNT,
}
