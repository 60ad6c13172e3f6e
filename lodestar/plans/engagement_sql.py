"""Reference SQL (DuckDB dialect) for the engagement jobs over ``engagement_docs``
and ``members``.

DuckDB's regular expressions are RE2, where '.' also matches a carriage return;
the follow pattern spells out the line breaks Java's '.' excludes.
"""

_LIKE = r"/like/(\d*)"
_COMMENT = r"/message/main/(\d*)/[^\n\r\x{85}\x{2028}\x{2029}]*"
_FOLLOW = r"/follow/([^\n\r\x{85}\x{2028}\x{2029}]*)"


def _keys(pattern: str, extra: str = "") -> str:
    return (f"SELECT {extra}regexp_extract(url, '{pattern}', 1) AS key FROM engagement_docs "
            f"WHERE url IS NOT NULL AND regexp_matches(url, '{pattern}')")


def _top(pattern: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, key) AS INTEGER) AS rank, key, n
FROM (SELECT key, CAST(count(*) AS BIGINT) AS n FROM ({_keys(pattern)}) k GROUP BY key ORDER BY n DESC, key LIMIT 10) t
"""


REQUEST_URLS = "SELECT id, url FROM engagement_docs WHERE url IS NOT NULL"

LIKE_CAPTURES = _keys(_LIKE, "id, ")

TOP_LIKED = _top(_LIKE)
TOP_COMMENTED = _top(_COMMENT)
TOP_FOLLOWED = _top(_FOLLOW)

_TAGGED = f"""
SELECT 'like' AS tag, key FROM ({_keys(_LIKE)}) a
UNION ALL SELECT 'comment' AS tag, key FROM ({_keys(_COMMENT)}) b
UNION ALL SELECT 'follow' AS tag, key FROM ({_keys(_FOLLOW)}) c
"""

ENGAGEMENT_REPORT = f"""
SELECT tag, CAST(rank AS INTEGER) AS rank, key, n FROM (
  SELECT tag, key, n, row_number() OVER (PARTITION BY tag ORDER BY n DESC, key) AS rank
  FROM (SELECT tag, key, CAST(count(*) AS BIGINT) AS n FROM ({_TAGGED}) t GROUP BY tag, key) c) r
WHERE rank <= 10
"""

_JAVA_DATE = r"^\S+ (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})$"

_LOCAL_TIME = f"""
try_strptime(
  regexp_extract(posted, '{_JAVA_DATE}', 4) || '-' ||
  CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                     regexp_extract(posted, '{_JAVA_DATE}', 1)) AS VARCHAR) || '-' ||
  regexp_extract(posted, '{_JAVA_DATE}', 2) || ' ' || regexp_extract(posted, '{_JAVA_DATE}', 3),
  '%Y-%m-%d %H:%M:%S')
"""

POSTED_ISO = f"""
SELECT id, CASE WHEN regexp_matches(posted, '{_JAVA_DATE}') THEN
  strftime(timezone('UTC', ({_LOCAL_TIME}) AT TIME ZONE 'Asia/Taipei'), '%Y-%m-%dT%H:%M:%SZ') END AS posted_utc
FROM engagement_docs
"""

_DATED = f"""
SELECT url, CAST(date_trunc('week', CAST(({_LOCAL_TIME}) AS DATE)) AS DATE) AS week
FROM engagement_docs WHERE regexp_matches(posted, '{_JAVA_DATE}') AND ({_LOCAL_TIME}) IS NOT NULL
"""


def _week_keys(tag: str, pattern: str) -> str:
    return (f"SELECT week, '{tag}' AS tag, regexp_extract(url, '{pattern}', 1) AS key FROM dated "
            f"WHERE url IS NOT NULL AND regexp_matches(url, '{pattern}')")


WEEKLY_ENGAGEMENT_TOP = f"""
WITH dated AS ({_DATED}),
k AS ({_week_keys('like', _LIKE)} UNION ALL {_week_keys('comment', _COMMENT)} UNION ALL {_week_keys('follow', _FOLLOW)}),
c AS (SELECT week, tag, key, CAST(count(*) AS BIGINT) AS n FROM k GROUP BY week, tag, key)
SELECT week, tag, CAST(rank AS INTEGER) AS rank, key, n FROM (
  SELECT *, row_number() OVER (PARTITION BY week, tag ORDER BY n DESC, key) AS rank FROM c) r
WHERE rank <= 10
"""

GENDER_COUNTS = """
SELECT CAST(count(*) FILTER (WHERE gender = 0) AS BIGINT) AS boys,
       CAST(count(*) FILTER (WHERE gender = 1) AS BIGINT) AS girls
FROM members
"""

DOCS_REINDEX = "SELECT url, member_id, posted FROM engagement_docs"

COLLECTION_COPY = "SELECT id, url, member_id, posted FROM engagement_docs"

MEMBER_RETENTION = f"""
WITH m AS (SELECT member_id, CAST(date_trunc('month', timezone('UTC', joined_at)) AS DATE) AS cohort FROM members),
a AS (SELECT DISTINCT e.member_id, CAST(date_trunc('month', CAST(left(p.posted_utc, 10) AS DATE)) AS DATE) AS month
      FROM engagement_docs e JOIN ({POSTED_ISO}) p ON p.id = e.id WHERE p.posted_utc IS NOT NULL),
g AS (SELECT cohort, month, members FROM (SELECT cohort, CAST(count(*) AS BIGINT) AS members FROM m GROUP BY cohort) c,
      (SELECT DISTINCT month FROM a) d WHERE month >= cohort)
SELECT g.cohort, g.month, g.members, CAST(count(x.member_id) AS BIGINT) AS active, count(x.member_id) / g.members AS retention
FROM g LEFT JOIN (SELECT m.cohort, a.month, a.member_id FROM m JOIN a ON a.member_id = m.member_id) x
  ON x.cohort = g.cohort AND x.month = g.month
GROUP BY g.cohort, g.month, g.members
"""

REFERENCE_SQL = {
    "member_retention": MEMBER_RETENTION,
    "request_urls": REQUEST_URLS,
    "like_captures": LIKE_CAPTURES,
    "top_liked": TOP_LIKED,
    "top_commented": TOP_COMMENTED,
    "top_followed": TOP_FOLLOWED,
    "weekly_engagement_top": WEEKLY_ENGAGEMENT_TOP,
    "engagement_report": ENGAGEMENT_REPORT,
    "gender_counts": GENDER_COUNTS,
    "posted_iso": POSTED_ISO,
    "docs_reindex": DOCS_REINDEX,
    "collection_copy": COLLECTION_COPY,
}
