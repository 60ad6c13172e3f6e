import os

from lodestar.operators import cells as ops
from lodestar.plans import cells as plans

SCHEMA = "row_key binary, family binary, qualifier binary, value binary, version bigint"


def _cells(spark, rows):
    return spark.createDataFrame([tuple(bytearray(x) if isinstance(x, bytes) else x for x in r) for r in rows], SCHEMA)


def test_tokens_become_distinct_cells(spark):
    lines = spark.createDataFrame([("a|b|a",), ("a,b|",)], "value string")
    got = sorted(bytes(r.qualifier) for r in ops.tokens_to_cells(lines, "value", "|", "1", "f").collect())
    assert got == [b"a", b"a,b", b"b"]
    first = ops.tokens_to_cells(lines, "value", "|", "1", "f").first()
    assert (bytes(first.row_key), bytes(first.family), bytes(first.value)) == (b"1", b"f", b"1")


def test_visible_cells_and_put(spark):
    cells = _cells(spark, [(b"1", b"f", b"a", b"old", 1), (b"1", b"f", b"a", b"new", 2), (b"1", b"f", b"a", b"new", 2),
                           (b"2", b"f", b"b", b"x", 5)])
    visible = {bytes(r.row_key) + bytes(r.qualifier): bytes(r.value) for r in ops.visible_cells(cells).collect()}
    assert visible == {b"1a": b"new", b"2b": b"x"}
    puts = spark.createDataFrame([(bytearray(b"2"), bytearray(b"f"), bytearray(b"b"), bytearray(b"1")),
                                  (bytearray(b"3"), bytearray(b"f"), bytearray(b"c"), bytearray(b"1"))],
                                 "row_key binary, family binary, qualifier binary, value binary")
    after = {bytes(r.row_key) + bytes(r.qualifier): bytes(r.value) for r in ops.cell_put(cells, puts).collect()}
    assert after == {b"1a": b"new", b"2b": b"1", b"3c": b"1"}
    again = ops.cell_put(ops.cell_put(cells, puts).withColumn("version", ops.F.lit(9).cast("bigint")), puts)
    assert {bytes(r.row_key) + bytes(r.qualifier): bytes(r.value) for r in again.collect()} == after


def test_get_and_delete_by_row_keys(spark):
    cells = _cells(spark, [(str(i).encode(), b"f", b"q", b"v", 1) for i in range(1, 6)])
    keys = ops.requested_keys(spark.createDataFrame([(1,), (1,), (9,)], "id bigint"), "id")
    assert [bytes(r.row_key) for r in ops.cell_get(cells, keys).collect()] == [b"1"]
    left = sorted(bytes(r.row_key) for r in ops.cell_delete(cells, keys).collect())
    assert left == [b"2", b"3", b"4", b"5"]
    twice = ops.cell_delete(ops.cell_delete(cells, keys), keys)
    assert sorted(bytes(r.row_key) for r in twice.collect()) == left


def test_render_row_with_counter(spark):
    # made-up cells; the 4-byte counter and the \xff value are deliberately malformed
    cells = _cells(spark, [(b"1", b"f", b"counter", bytes.fromhex("000000000000002A"), 1),
                           (b"1", b"f", b"a", b"x", 1), (b"7", b"f", b"counter", b"\x00\x00\x00\x05", 1),
                           (b"7", b"meta", b"z", b"\xff", 1), (b"7", b"f", b"\xc3\xa9", b"", 1)])
    got = {bytes(r.row_key): r.line for r in ops.render_cell_rows(cells).collect()}
    assert got == {b"1": "1:(a,x)(counter,42)", b"7": "7:(counter,null)(é,)(z,�)"}


def _python_render(cells, keys):
    """Plain-Python rendering of the visible cells of the requested rows."""
    newest = {}
    for r in cells:
        coord = (bytes(r.row_key), bytes(r.family), bytes(r.qualifier))
        if coord not in newest or r.version > newest[coord][1]:
            newest[coord] = (bytes(r.value), r.version)
    rows = {}
    for (row, family, qualifier), (value, _) in newest.items():
        if row not in keys:
            continue
        if qualifier == b"counter":
            text = str(int.from_bytes(value, "big", signed=True)) if len(value) == 8 else "null"
        else:
            text = value.decode("utf-8", "replace")
        rows.setdefault(row, []).append(((family, qualifier), f"({qualifier.decode('utf-8', 'replace')},{text})"))
    return {row: row.decode("utf-8", "replace") + ":" + "".join(p for _, p in sorted(pieces))
            for row, pieces in rows.items()}


def test_render_matches_plain_python_on_odd_tables(spark, data_root):
    tables = os.path.join(data_root, "odd")
    cells = spark.read.parquet(f"{tables}/cells.parquet").collect()
    keys = {str(r.id).encode() for r in spark.read.parquet(f"{tables}/people_changes.parquet").collect()}
    got = {bytes(r.row_key): r.line for r in plans.cell_rows_render(spark, tables).collect()}
    assert got == _python_render(cells, keys)
