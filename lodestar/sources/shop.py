"""The shop's unquoted comma-separated exports: order lines and view lines.

Lines arrive as ``(file, value)`` rows, one per text line. A line containing the
header marker anywhere is a header and is dropped. Pieces are the texts between
commas with no quoting or trimming; pieces past the declared columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.rows import keep_non_null, keep_where

ORDER_COLUMNS = ["storeid", "catid_1", "catid_2", "orderno", "datestime", "amt", "userid"]
VIEW_COLUMNS = ["dates", "time", "storeid", "catid_1", "catid_2", "userid"]
HEADER_MARKER = "dates"

_DIGITS = r"^[0-9]+\z"
_SIGNED_DIGITS = r"^-?[0-9]+\z"


def read_lines_with_file(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Read text files as ``(file, value)`` rows; ``file`` is the path relative to ``root``."""
    lines = spark.read.text(location).select(F.col("_metadata.file_path").alias("file"), "value")
    if root:
        prefix = root.rstrip("/") + "/"
        lines = lines.withColumn(
            "file", F.when(F.col("file").startswith(prefix), F.substring(F.col("file"), len(prefix) + 1, 1 << 30))
            .otherwise(F.col("file")),
        )
    return lines


def delimited_scan(lines: DataFrame, columns: list[str], skip_containing: str | None = HEADER_MARKER,
                   sep: str = ",", col: str = "value") -> DataFrame:
    """Split unquoted delimited lines into text columns.

    Lines containing ``skip_containing`` are dropped as headers; lines with fewer
    pieces than ``columns`` are dropped; pieces past the last column are ignored.
    Values are kept exactly as written.
    """
    body = lines if skip_containing is None else lines.where(~F.col(col).contains(skip_containing))
    p = F.split(F.col(col), _quote(sep), -1)
    rows = body.select(p.alias("_p")).select(*[_piece(F.col("_p"), i).alias(c) for i, c in enumerate(columns)],
                                            F.size("_p").alias("_n"))
    return keep_where(rows, F.col("_n") >= len(columns)).drop("_n")


def _quote(sep: str) -> str:
    return "\\Q" + sep + "\\E"


def files_under(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of files whose name starts with ``prefix`` (pushed to the scan as a filter)."""
    return lines.where(F.col("file").startswith(prefix))


def _piece(pieces: Column, i: int) -> Column:
    return F.try_element_at(pieces, F.lit(i + 1))


def _order_pieces(lines: DataFrame, header_marker: str) -> DataFrame:
    body = lines.where(~F.col("value").contains(header_marker))
    pieces = F.split(F.col("value"), ",", -1)
    return body.select("file", "value", pieces.alias("_p"))


def _order_reason(p: Column) -> Column:
    """The first failing check of an order line, NULL when it is complete."""
    return (
        F.when(F.size(p) < len(ORDER_COLUMNS), F.lit("short"))
        .when(~_piece(p, 0).rlike(_DIGITS), F.lit("bad_store"))
        .when(~_piece(p, 5).rlike(_SIGNED_DIGITS), F.lit("bad_amount"))
        .when(_piece(p, 6) == "", F.lit("no_user"))
    )


def order_scan(lines: DataFrame, header_marker: str = HEADER_MARKER) -> DataFrame:
    """Typed order rows from order lines; header lines dropped, incomplete lines left out.

    A line is kept when it has at least seven pieces, storeid is ASCII digits, amt is
    ASCII digits with an optional leading '-', and userid is not empty.
    """
    parsed = _order_pieces(lines, header_marker)
    p = F.col("_p")
    kept = keep_where(parsed, _order_reason(p).isNull())
    return kept.select(
        _piece(p, 0).try_cast("bigint").alias("storeid"),
        _piece(p, 1).alias("catid_1"),
        _piece(p, 2).alias("catid_2"),
        _piece(p, 3).alias("orderno"),
        _piece(p, 4).alias("datestime"),
        _piece(p, 5).try_cast("bigint").alias("amt"),
        _piece(p, 6).alias("userid"),
    )


def order_rejects(lines: DataFrame, header_marker: str = HEADER_MARKER) -> DataFrame:
    """The quarantine side of :func:`order_scan`: non-header lines lacking a required
    field, with the first failing check ('short', 'bad_store', 'bad_amount', 'no_user')."""
    parsed = _order_pieces(lines, header_marker)
    return keep_non_null(parsed.select("file", "value", _order_reason(F.col("_p")).alias("reason")), ["reason"])


def view_scan(lines: DataFrame, header_marker: str = HEADER_MARKER) -> DataFrame:
    """Six text columns per view line; header lines, short lines and lines with an
    empty user are dropped. Values are the pieces exactly as written."""
    return delimited_scan(lines, VIEW_COLUMNS, header_marker).where(F.col("userid") != "")
