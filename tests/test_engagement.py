import datetime as dt
from lodestar.operators import engagement as ops


def _docs(spark, urls, posted=None):
    posted = posted or ["Mon May 02 01:39:07 CST 2016"] * len(urls)
    rows = [(str(i), u, None, p) for i, (u, p) in enumerate(zip(urls, posted))]
    return spark.createDataFrame(rows, "id string, url string, member_id bigint, posted string")


def test_like_captures_keep_empty_keys(spark):
    docs = _docs(spark, ["/like/12", "/x/like/12?a=1", "/like/abc", "/likes", "/LIKE/5", None])
    got = sorted((r.key, r.n) for r in ops.top_captures(docs, ops.LIKE_PATTERN).collect())
    assert got == [("", 1), ("12", 2)]


def test_comment_needs_a_slash_after_the_digits(spark):
    docs = _docs(spark, ["/message/main/7/x", "/message/main/7", "/v2/message/main/7/thread"])
    assert [(r.key, r.n) for r in ops.top_captures(docs, ops.COMMENT_PATTERN).collect()] == [("7", 2)]


def test_follow_keeps_query_string_and_ranks_ties_by_key(spark):
    docs = _docs(spark, ["/follow/ann?x=1", "/follow/ann", "/follow/", "/follow/bob", "/follow/bob"])
    got = [(r.rank, r.key, r.n) for r in ops.top_captures(docs, ops.FOLLOW_PATTERN).orderBy("rank").collect()]
    assert got == [(1, "bob", 2), (2, "", 1), (3, "ann", 1), (4, "ann?x=1", 1)]


def test_top_k_keeps_ten(spark):
    docs = _docs(spark, [f"/like/{i}" for i in range(15) for _ in range(i + 1)])
    got = [r.key for r in ops.top_captures(docs, ops.LIKE_PATTERN, k=10).orderBy("rank").collect()]
    assert got == [str(i) for i in range(14, 4, -1)]


def test_gender_counts_ignore_other_codes(spark):
    members = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 2), (5, None)], "member_id bigint, gender int")
    assert tuple(ops.gender_counts(members).first()) == (2, 1)
    assert tuple(ops.gender_counts(members.limit(0)).first()) == (0, 0)


def test_weekly_top_groups_by_monday(spark):
    docs = _docs(spark, ["/like/1", "/like/1", "/like/2", "/follow/x"],
                 ["Sun Jun 12 23:00:00 CST 2016", "Mon Jun 13 01:00:00 CST 2016", "Mon Jun 06 00:00:00 CST 2016",
                  "bad date"])
    got = sorted(tuple(r) for r in ops.weekly_engagement_top(docs).collect())
    assert got == [(dt.date(2016, 6, 6), "like", 1, "1", 1), (dt.date(2016, 6, 6), "like", 2, "2", 1),
                   (dt.date(2016, 6, 13), "like", 1, "1", 1)]
