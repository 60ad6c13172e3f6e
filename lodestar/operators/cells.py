"""Wide-column tables as long cell tables ``(row_key, family, qualifier, value, version)``.

All coordinates and values are bytes. The visible state of a table is the newest
version of every cell. Puts, gets and deletes are joins and aggregations on the
cell coordinate; rendering a row's cells into one line is done in two levels
(per family and leading qualifier bytes, then per row), so a hot row is sorted
and joined in many tasks before its pieces are concatenated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.binary import be_long_text
from lodestar.functions.text import split_keep_inner, utf8_text

COORDINATE = ["row_key", "family", "qualifier"]
COUNTER_QUALIFIER = b"counter"


def _bytes(text: str):
    return F.lit(bytearray(text.encode("utf-8")))


def tokens_to_cells(lines: DataFrame, col: str, sep: str, row_key: str, family: str,
                    value: str = "1", distinct: bool = True) -> DataFrame:
    """One cell per distinct token: the token (UTF-8) is the qualifier holding ``value``.

    With ``distinct=False`` a token seen many times gives that many identical
    cells, for consumers that combine cells by coordinate anyway (a bulk put),
    which saves a shuffle.
    """
    tokens = lines.select(F.explode(split_keep_inner(col, sep)).alias("_t"))
    qualifiers = tokens.select(F.encode("_t", "UTF-8").alias("qualifier"))
    if distinct:
        qualifiers = qualifiers.distinct()
    return qualifiers.select(
        _bytes(row_key).alias("row_key"), _bytes(family).alias("family"), "qualifier", _bytes(value).alias("value")
    )


def visible_cells(cells: DataFrame) -> DataFrame:
    """The newest version of every cell: ``(row_key, family, qualifier, value, version)``."""
    newest = F.max_by(F.struct("value", "version"), "version").alias("_c")
    return cells.groupBy(*COORDINATE).agg(newest).select(*COORDINATE, "_c.value", "_c.version")


def cell_put(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Visible cells after a bulk put that is newer than every stored version.

    One aggregation over the union: puts outrank stored cells, stored cells
    rank by version. Repeating the put leaves the same result.
    """
    stored = cells.select(*COORDINATE, "value", F.lit(0).alias("_put"), F.col("version").alias("_version"))
    new = puts.select(*COORDINATE, "value", F.lit(1).alias("_put"), F.lit(None).cast("bigint").alias("_version"))
    winner = F.max_by("value", F.struct("_put", "_version")).alias("value")
    return stored.unionByName(new).groupBy(*COORDINATE).agg(winner)


def requested_keys(ids: DataFrame, col: str) -> DataFrame:
    """Distinct row keys: the decimal text, UTF-8 encoded, of an id column."""
    return ids.select(F.encode(F.col(col).cast("string"), "UTF-8").alias("row_key")).distinct()


def cell_get(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Visible cells of the requested row keys; keys without cells give nothing."""
    return visible_cells(cells.join(keys.select("row_key"), "row_key", "left_semi")).select(*COORDINATE, "value")


def cell_delete(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """The table without the requested rows: all families and versions removed."""
    return cells.join(keys.select("row_key"), "row_key", "left_anti")


def counter_totals(cells: DataFrame) -> DataFrame:
    """``(row_key, total)``: per row, the sum of its visible 8-byte 'counter' cells
    over all families, decoded as big-endian signed longs; NULL if the sum overflows.
    Rows without such a cell are absent. Expects visible cells."""
    counters = cells.where((F.col("qualifier") == F.lit(bytearray(COUNTER_QUALIFIER)))
                           & (F.octet_length("value") == 8))
    decoded = counters.select("row_key", be_long_text("value").cast("bigint").alias("_c"))
    return decoded.groupBy("row_key").agg(F.try_sum("_c").alias("total"))


def render_value(qualifier, value):
    """A cell value as text: 'counter' as a big-endian signed long ('null' unless
    8 bytes), anything else as UTF-8 text."""
    is_counter = qualifier == F.lit(bytearray(COUNTER_QUALIFIER))
    return F.when(is_counter, F.coalesce(be_long_text(value), F.lit("null"))).otherwise(utf8_text(value))


def render_cell_rows(cells: DataFrame) -> DataFrame:
    """``(row_key, line)``: 'row:(q,v)(q,v)...' with cells ordered by (family, qualifier)
    as unsigned bytes. Expects one cell per coordinate (visible cells)."""
    pieces = cells.select(
        "row_key", "family", "qualifier",
        F.concat(F.lit("("), utf8_text("qualifier"), F.lit(","),
                 render_value(F.col("qualifier"), F.col("value")), F.lit(")")).alias("_piece"),
    )
    # Ranges of the coordinates that occur split a row with many cells over several tasks, in order.
    ranged = pieces.repartitionByRange(*COORDINATE).withColumn("_range", F.spark_partition_id())
    partial = ranged.groupBy("row_key", "_range").agg(_joined("family", "qualifier", "_piece").alias("_part"))
    rows = partial.groupBy("row_key").agg(_joined("_range", "_part").alias("_cells"))
    return rows.select("row_key", F.concat(utf8_text("row_key"), F.lit(":"), F.col("_cells")).alias("line"))


def _joined(*columns: str):
    """The texts of the last column, joined in the order of the others."""
    return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(*columns))), lambda x: x[columns[-1]]), "")
