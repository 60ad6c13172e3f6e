"""Retention of members and influence among names, over made-up members."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from lodestar.operators.influence import influence
from lodestar.operators.retention import cohort_retention
from lodestar.plans import engagement


def test_cohorts_keep_months_without_activity(spark):
    may, june, july = (dt.date(2016, m, 1) for m in (5, 6, 7))
    members = spark.createDataFrame([(1, may), (2, may), (3, july)], "member_id bigint, cohort date")
    # member 9 is unknown; its document still makes June a month
    active = spark.createDataFrame([(1, may), (1, may), (9, june), (None, june), (3, may), (1, july)], "member_id bigint, month date")
    got = sorted(tuple(r) for r in cohort_retention(members, active).collect())
    assert got == [(may, may, 2, 1, 0.5), (may, june, 2, 0, 0.0), (may, july, 2, 1, 0.5), (july, july, 1, 0, 0.0)]


def test_repeated_documents_change_nothing(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    shutil.copy(os.path.join(tables, "members.parquet"), scratch)
    docs = spark.read.parquet(os.path.join(tables, "engagement_docs.parquet"))
    docs.unionByName(docs.withColumn("id", F.concat("id", F.lit("-copy")))).write.parquet(
        os.path.join(scratch, "engagement_docs.parquet"))
    assert sorted(engagement.member_retention(spark, scratch).collect()) == sorted(engagement.member_retention(spark, tables).collect())
    once, twice = ({r.name: (r.followers, round(r.influence, 12)) for r in engagement.member_influence(spark, t).collect()}
                   for t in (tables, scratch))
    assert once == twice


def _plain_influence(links, steps=400):
    links = {(a, b) for a, b in links if a != b}
    names = {x for link in links for x in link}
    follows = {x: [b for a, b in links if a == x] for x in names}
    value = dict.fromkeys(names, 1 / len(names))
    for _ in range(steps):
        lost = sum(value[x] for x in names if not follows[x])
        new = dict.fromkeys(names, 0.15 / len(names) + 0.85 * lost / len(names))
        for x, others in follows.items():
            for y in others:
                new[y] += 0.85 * value[x] / len(others)
        value = new
    return value


def test_influence_solves_its_equation(spark):
    # a circle, a name that follows nobody, a repeated link and a link to itself
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "d"), ("a", "d"), ("e", "e"), ("e", "d"), ("b", "d")]
    got = {r.name: r for r in influence(spark.createDataFrame(links, "follower string, followed string")).collect()}
    expected = _plain_influence(links)
    assert set(got) == set(expected) and abs(sum(r.influence for r in got.values()) - 1) < 1e-9
    assert all(abs(got[n].influence - expected[n]) < 1e-8 for n in got)
    assert {n: r.followers for n, r in got.items()} == {"a": 1, "b": 1, "c": 1, "d": 3, "e": 0}


def test_no_links(spark):
    assert influence(spark.createDataFrame([], "follower string, followed string")).count() == 0
