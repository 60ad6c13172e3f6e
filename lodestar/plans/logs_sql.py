"""Reference SQL (DuckDB dialect) for the access-log jobs over ``access_lines``.

The combined-log pattern is restated for RE2 with Java's ASCII classes spelled
out: ``\\s`` also covers the vertical tab, and '.' excludes every Java line break.
"""

_S = r"[ \t\n\x0B\f\r]"
_NS = r"[^ \t\n\x0B\f\r]"
_DOT = r"[^\n\r\x{85}\x{2028}\x{2029}]"
_PATTERN = (
    rf'^([\d.]+) ({_NS}+) ({_NS}+) \[([\w\d:/]+{_S}[+\-]\d{{4}})\] "({_DOT}+?)" (\d{{3}}) ([\d\-]+) '
    rf'"([^"]+)" "([^"]+)"{_DOT}*'
)


def _g(i: int) -> str:
    return f"regexp_extract(value, '{_PATTERN}', {i})"


ACCESS_LOG_FIELDS = f"""
SELECT value, m AS matched,
  CASE WHEN m THEN {_g(1)} END AS ip, CASE WHEN m THEN {_g(2)} END AS ident,
  CASE WHEN m THEN {_g(3)} END AS user, CASE WHEN m THEN {_g(4)} END AS time,
  CASE WHEN m THEN {_g(5)} END AS request, CASE WHEN m THEN CAST({_g(6)} AS INTEGER) END AS status,
  CASE WHEN m AND regexp_full_match({_g(7)}, '[0-9]+') THEN TRY_CAST({_g(7)} AS BIGINT) END AS bytes,
  CASE WHEN m THEN {_g(8)} END AS referrer, CASE WHEN m THEN {_g(9)} END AS agent
FROM (SELECT value, regexp_matches(value, '{_PATTERN}') AS m FROM access_lines) t
"""

ACCESS_LOG_REPORT = f"""
WITH f AS ({ACCESS_LOG_FIELDS}),
k AS (SELECT CASE WHEN matched AND lower(user) <> '-' THEN ip END AS ip,
             CASE WHEN matched AND lower(user) <> '-' THEN user END AS user,
             CASE WHEN matched AND lower(user) <> '-' THEN request END AS request,
             coalesce(bytes, 0) AS b FROM f)
SELECT ip, user, request, CAST(count(*) AS BIGINT) AS n, CAST(sum(b) AS BIGINT) AS bytes
FROM k GROUP BY ip, user, request
"""

ACCESS_LOG_HOURLY = f"""
SELECT CAST(date_trunc('hour', timezone('UTC', logged)) AS TIMESTAMP) AS hour, CAST(count(*) AS BIGINT) AS n,
       CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS bytes
FROM (SELECT try_strptime(time, '%d/%b/%Y:%H:%M:%S %z') AS logged, bytes FROM ({ACCESS_LOG_FIELDS}) f WHERE matched) t
WHERE logged IS NOT NULL GROUP BY 1
"""

ACCESS_LOG_TOP_CLIENTS = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, ip) AS INTEGER) AS rank, ip, n, bytes FROM (
  SELECT ip, CAST(count(*) AS BIGINT) AS n, CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS bytes
  FROM ({ACCESS_LOG_FIELDS}) f WHERE matched GROUP BY ip ORDER BY n DESC, ip LIMIT 10) t
"""

_TIMED = f"""
SELECT ip, request, coalesce(bytes, 0) AS bytes, epoch(try_strptime(time, '%d/%b/%Y:%H:%M:%S %z'))::BIGINT AS t
FROM ({ACCESS_LOG_FIELDS}) f WHERE matched AND try_strptime(time, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL
"""

# Each request with the number of its client's visit.
_IN_VISITS = f"""
SELECT *, sum(CASE WHEN before IS NULL OR t - before > 1800 THEN 1 ELSE 0 END) OVER (PARTITION BY ip ORDER BY t, request) AS visit
FROM (SELECT *, lag(t) OVER (PARTITION BY ip ORDER BY t, request) AS before FROM ({_TIMED}) r) g
"""

ACCESS_LOG_SESSIONS = f"""
SELECT ip, CAST(make_timestamp(min(t) * 1000000) AS TIMESTAMP) AS started_at,
       CAST(make_timestamp(max(t) * 1000000) AS TIMESTAMP) AS ended_at,
       CAST(count(*) AS BIGINT) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes
FROM ({_IN_VISITS}) v GROUP BY ip, visit
"""

PAGE_FLOW = f"""
WITH p AS (SELECT ip, visit, t, request, string_split(CASE WHEN contains(request, ' ') THEN string_split(request, ' ')[2]
                  ELSE request END, '?')[1] AS page FROM ({_IN_VISITS}) v),
s AS (SELECT page, lead(page) OVER (PARTITION BY ip, visit ORDER BY t, request) AS next_page FROM p)
SELECT page, next_page, CAST(count(*) AS BIGINT) AS n, count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
FROM s GROUP BY page, next_page
"""

REPLICATED_LINES = """
SELECT value, CAST(c AS INTEGER) AS copy FROM access_lines, range(1, 9) AS r(c)
"""

TEXT_COPY = "SELECT value FROM access_lines"

REFERENCE_SQL = {
    "access_log_fields": ACCESS_LOG_FIELDS,
    "access_log_report": ACCESS_LOG_REPORT,
    "access_log_hourly": ACCESS_LOG_HOURLY,
    "access_log_top_clients": ACCESS_LOG_TOP_CLIENTS,
    "access_log_sessions": ACCESS_LOG_SESSIONS,
    "page_flow": PAGE_FLOW,
    "replicated_lines": REPLICATED_LINES,
    "text_copy": TEXT_COPY,
}
