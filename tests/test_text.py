import pytest
from pyspark.sql import functions as F

from lodestar.functions.text import characters, split_keep_inner
from lodestar.operators import text as ops
from lodestar.operators.keyed import assign_row_ids


@pytest.mark.parametrize("value,sep,expected", [
    ("a,,b,,", ",", ["a", "", "b"]),
    (",a", ",", ["", "a"]),
    (",,", ",", []),
    ("", ",", [""]),
    ("a|b|", "|", ["a", "b"]),
    ("|||", "|", []),
    ("a|b\n|", "|", ["a", "b\n"]),
    ("a  b ", " ", ["a", "", "b"]),
    ("x.y", ".", ["x", "y"]),
])
def test_split_keeps_leading_and_inner_empty_tokens(spark, value, sep, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(split_keep_inner("v", sep)).first()[0] == expected


def test_characters_are_code_points(spark):
    df = spark.createDataFrame([("a😀|",), ("",)], "v string")
    assert [r[0] for r in df.select(characters("v")).collect()] == [["a", "😀", "|"], [""]]


def test_word_and_character_counts(spark):
    lines = spark.createDataFrame([("a|b|",), ("a||",), ("",), ("|",), ("a|b|",)], "value string")
    assert dict(ops.word_count(lines).collect()) == {"a": 3, "b": 2, "": 1}
    chars = dict(ops.character_count(lines).collect())
    assert chars == {"a": 3, "b": 2, "|": 7, "": 1}
    assert sum(chars.values()) == sum(len(v) for v in ["a|b|", "a||", "|", "a|b|"]) + 1


def test_tokenize_positions(spark):
    lines = spark.createDataFrame([(1, "x||y|"), (2, "|")], "line_no bigint, value string")
    got = [tuple(r) for r in ops.tokenize(lines, "value", "|", keep=["line_no"]).collect()]
    assert got == [(1, 0, "x"), (1, 1, ""), (1, 2, "y")]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_row_ids_follow_the_order_not_the_partitioning(spark, partitions):
    rows = [(line, pos, f"t{line}.{pos}") for line in range(40, 0, -1) for pos in range(line % 4)]
    df = spark.createDataFrame(rows, "line_no bigint, pos int, token string").repartition(partitions)
    numbered = assign_row_ids(df, ["line_no", "pos"], partitions=5).orderBy("id").collect()
    expected = sorted(rows)
    assert [r.id for r in numbered] == list(range(len(expected)))
    assert [(r.line_no, r.pos) for r in numbered] == [(a, b) for a, b, _ in expected]


def test_row_ids_with_descending_order(spark):
    df = spark.createDataFrame([("b", True), ("a", False), (None, True), ("c", True)], "term string, flag boolean")
    numbered = assign_row_ids(df, [F.col("flag").desc(), F.col("term").asc_nulls_last()]).orderBy("id").collect()
    assert [(r.id, r.term) for r in numbered] == [(0, "b"), (1, "c"), (2, None), (3, "a")]


def test_row_ids_and_filters_on_empty_input(spark):
    from lodestar.operators.rows import keep_non_null, keep_where

    empty = spark.createDataFrame([], "line_no bigint, pos int, token string")
    assert assign_row_ids(empty, ["line_no", "pos"]).count() == 0
    df = spark.createDataFrame([(1, None), (2, "x")], "k int, v string")
    assert [r.k for r in keep_non_null(df, ["v"]).collect()] == [2]
    assert keep_where(df, F.lit(False)).count() == 0
    assert keep_where(df, F.col("v") == "x").columns == ["k", "v"]


def test_pairs_are_one_line_each_whatever_their_text(spark, scratch):
    import os

    from lodestar.plans import pipetext

    spark.createDataFrame([(1, "a\rb|c")], "line_no bigint, value string").write.parquet(os.path.join(scratch, "pipe_lines.parquet"))
    assert sorted(r.value for r in pipetext.pair_text_write(spark, scratch).collect()) == ["(a\rb,1)", "(c,1)"]
