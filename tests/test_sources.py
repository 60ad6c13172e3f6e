import json
import os

from lodestar.sources import documents, jdbc, text


def test_text_copy_keeps_lines_and_file_count(spark, scratch):
    lines = ["a", "", "  b", "a", "ü"] * 5
    src = os.path.join(scratch, "src.txt")
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    dst = os.path.join(scratch, "dst")
    text.text_copy(spark, src, dst, files=3)
    assert sorted(r.value for r in spark.read.text(dst).collect()) == sorted(lines)
    assert len([f for f in os.listdir(dst) if f.startswith("part-")]) == 3


def test_pair_text_lines(spark, scratch):
    pairs = spark.createDataFrame([("ann", 11), ("a,b", 2)], "word string, n bigint")
    text.pair_text_write(pairs, "word", "n", os.path.join(scratch, "pairs"))
    assert sorted(r.value for r in spark.read.text(os.path.join(scratch, "pairs")).collect()) == ["(a,b,2)", "(ann,11)"]


def test_replicate_scans_once_and_numbers_copies(spark):
    df = spark.createDataFrame([("x",), ("x",), ("y",)], "value string")
    rows = text.replicate(df, 3).collect()
    assert len(rows) == 9 and sorted({r.copy for r in rows}) == [1, 2, 3]
    assert sum(1 for r in rows if r.value == "x" and r.copy == 2) == 2


def test_json_export_writes_explicit_nulls(spark, scratch):
    docs = spark.createDataFrame([("1", None, 7, "Sun Jun 12 09:30:00 CST 2016"), ("2", "/like/1", None, None)],
                                 documents.REQUEST_DOC_SCHEMA)
    out = os.path.join(scratch, "export")
    documents.export_json_lines(docs, out, "posted", "Asia/Taipei")
    parsed = sorted((json.loads(r.value) for r in spark.read.text(out).collect()), key=lambda d: d["id"])
    assert parsed == [{"id": "1", "url": None, "member_id": 7, "posted": "2016-06-12T01:30:00Z"},
                      {"id": "2", "url": "/like/1", "member_id": None, "posted": None}]


def test_reindex_appends_bodies_and_copy_by_id_is_idempotent(spark, scratch):
    docs = spark.createDataFrame([("1", "/a", 1, "p"), ("2", None, None, None)], documents.REQUEST_DOC_SCHEMA)
    index = os.path.join(scratch, "index")
    documents.document_reindex(docs, index)
    back = documents.document_scan(spark, index, documents.REQUEST_BODY_SCHEMA)
    assert sorted(back.collect(), key=str) == sorted([("/a", 1, "p"), (None, None, None)], key=str)
    target = os.path.join(scratch, "collection")
    documents.collection_copy(docs, target)
    documents.collection_copy(docs, target)
    assert sorted(tuple(r) for r in documents.collection_read(spark, target).collect()) == [
        ("1", "/a", 1, "p"), ("2", None, None, None)]


def test_document_scan_applies_declared_schema(spark, scratch):
    path = os.path.join(scratch, "status.json")
    with open(path, "w") as fh:
        fh.write(json.dumps({"message": "m", "host": "h", "extra": 1}) + "\n")
    row = documents.document_scan(spark, path, documents.MONITOR_STATUS_SCHEMA).first()
    assert row.message == "m" and row.host == "h" and row.ops is None and len(row) == 19


def test_constant_columns_for_inserts(spark):
    rows = jdbc.with_constants(spark.createDataFrame([("x",), ("",)], "name string"), {"value": "abcd"}).collect()
    assert [tuple(r) for r in rows] == [("x", "abcd"), ("", "abcd")]


def test_generic_delimited_scan(spark):
    from lodestar.sources.shop import delimited_scan

    lines = spark.createDataFrame([("h1;h2",), ("a;b;c",), ("x",), ("p;;",)], "value string")
    got = [tuple(r) for r in delimited_scan(lines, ["c1", "c2"], skip_containing="h1", sep=";").collect()]
    assert got == [("a", "b"), ("p", "")]


def test_sql_over_named_frames(spark):
    from lodestar.sources.tables import sql_over_views

    orders = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    assert sql_over_views(spark, "SELECT count(*) AS n FROM {orders} WHERE id > 1", orders=orders).first().n == 1


def test_row_lines_export(spark, scratch):
    import datetime as dt

    from lodestar.sources import keyed

    df = spark.createDataFrame([(1, None, dt.datetime(2016, 1, 2, 3, 4, 5))], "id bigint, name string, at timestamp")
    keyed.table_export_text(df, os.path.join(scratch, "rows"))
    assert [r.value for r in spark.read.text(os.path.join(scratch, "rows")).collect()] == [
        "{id: 1, name: null, at: 2016-01-02T03:04:05Z}"]


def test_keyword_filter_and_union(spark):
    from lodestar.operators.text import keyword_filter, union_all

    df = spark.createDataFrame([("ERROR x",), ("IOException",), ("error",), (None,)], "v string")
    assert [r.v for r in keyword_filter(df, "v", ["ERROR", "Exception"]).collect()] == ["ERROR x", "IOException"]
    assert [r.v for r in keyword_filter(df, "v", ["ERROR", "Exception"], negate=True).collect()] == ["error"]
    assert union_all(df, df, df).count() == 12


def test_normalize_timestamps(spark):
    docs = spark.createDataFrame([("1", "Thu May 05 09:06:52 CST 2016")], "id string, posted string")
    assert documents.normalize_timestamps(docs, "posted", "Asia/Taipei").first().posted == "2016-05-05T01:06:52Z"


def test_docs_export_matches_python_on_odd_tables(spark, data_root):
    import pyarrow.parquet as pq

    from lodestar.plans import engagement

    tables = os.path.join(data_root, "odd")
    posted = {r.id: r.posted_utc for r in engagement.posted_iso(spark, tables).collect()}
    expected = {d["id"]: {"id": d["id"], "url": d["url"], "member_id": d["member_id"], "posted": posted[d["id"]]}
                for d in pq.read_table(os.path.join(tables, "engagement_docs.parquet")).to_pylist()}
    rows = engagement.docs_export_json(spark, tables).collect()
    assert len(rows) == len(expected)
    assert {r.id: json.loads(r.value) for r in rows} == expected


def test_failed_relational_append_fails_the_job(spark):
    import pytest

    rows = jdbc.with_constants(spark.createDataFrame([("x",)], "name string"), {"value": "abcd"})
    # an unknown JDBC scheme: the write fails without any database being contacted
    with pytest.raises(Exception, match="(?i)driver"):
        jdbc.jdbc_append(rows, "jdbc:lodestar-missing://nowhere/db", "report")
