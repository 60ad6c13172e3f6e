"""Rules that ordinary tables rarely exercise."""

import math
import time
from lodestar.functions.text import split_keep_inner
from lodestar.operators import cells
from lodestar.operators import similarity as sim
from lodestar.sources import keyed, text
from pyspark.sql import functions as F

VECTORS = "vec_id bigint, features map<string, double>"


def test_extreme_weights_keep_norms_and_cosines(spark):
    vectors = spark.createDataFrame([(1, {"x": 1e200}), (2, {"x": -1e200}), (3, {"x": 1e-11})], VECTORS)
    assert dict(sim.vector_norms(vectors).collect()) == {1: 1e200, 2: 1e200, 3: 1e-11}
    pairs = {(r.left_id, r.right_id): r.cosine for r in sim.cosine_pairs(vectors).collect()}
    assert pairs == {(1, 2): -1.0, (1, 3): 1.0, (2, 3): -1.0}


def test_many_hot_features_are_all_split(spark):
    rows = [(i, {f"f{j}": 1.0 for j in range(30)}) for i in range(20)]
    got = sim.cosine_pairs(spark.createDataFrame(rows, VECTORS), block_rows=4).collect()
    assert len(got) == 190 and all(math.isclose(r.cosine, 1.0) for r in got)


def test_rendering_a_row_whose_qualifiers_share_a_prefix(spark):
    names = [f"user:{i:03}" for i in range(200)]
    rows = [(b"1", b"f", n.encode(), b"v", 1) for n in reversed(names)]
    df = spark.createDataFrame(rows, "row_key binary, family binary, qualifier binary, value binary, version bigint")
    (row,) = cells.render_cell_rows(df.repartition(5)).collect()
    assert row.line == "1:" + "".join(f"({n},v)" for n in names)


def test_copied_lines_keep_carriage_returns(spark, scratch):
    lines = ["a\r", "b\rc", ""]
    text.text_write(spark.createDataFrame([(x,) for x in lines], "value string"), f"{scratch}/a")
    text.text_copy(spark, f"{scratch}/a", f"{scratch}/b")
    assert sorted(r.value for r in text.text_scan(spark, f"{scratch}/b", text.LINE_END).collect()) == sorted(lines)


def test_a_line_break_in_a_value_stays_on_its_line(spark):
    # A made-up name.
    (row,) = keyed.row_lines(spark.createDataFrame([(1, "Ann\nLee")], "id bigint, name string")).collect()
    assert row.value == "{id: 1, name: Ann\\nLee}"


def test_long_runs_of_separators_take_linear_time(spark):
    df = spark.createDataFrame([("a" + "|" * 80_000 + "b" + "|" * 80_000,)], "v string")
    start = time.perf_counter()
    assert df.select(F.size(split_keep_inner("v", "|"))).first()[0] == 80_001
    assert time.perf_counter() - start < 20
