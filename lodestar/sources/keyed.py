"""Keyed tables: writes by primary key, reads of the current row per key.

Stores such as Cassandra, HBase, an index written by document id or a
collection written by ``_id`` keep one current row per key, and a later write
replaces the columns it carries. On plain files the same contract is kept by
appending each write with a write stamp and resolving the newest row per key on
read, which is idempotent: replaying a write adds rows that resolve to the same
table. ``keyed_upsert`` is the table-to-table form of the same rule.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WRITE_STAMP = "_write_stamp"


# Formats of plain files, which keep no key themselves.
FILE_FORMATS = ("parquet", "orc", "json")


def keyed_append(df: DataFrame, location: str, stamp: int | Column | None = None, fmt: str = "parquet",
                 options: dict | None = None) -> None:
    """Append ``df`` as one write; later writes win per key on read.

    A store that resolves keys itself, reached through its connector, gets the rows as they are.
    """
    if fmt not in FILE_FORMATS:
        df.write.format(fmt).options(**(options or {})).mode("append").save(location)
        return
    stamp_col = stamp if isinstance(stamp, Column) else F.lit(stamp if stamp is not None else time.time_ns() // 1000)
    df.withColumn(WRITE_STAMP, stamp_col.cast("bigint")).write.format(fmt).options(**(options or {})).mode(
        "append").save(location)


def keyed_read(spark: SparkSession, location: str, keys: list[str], fmt: str = "parquet",
               then_by: list[str] | None = None, schema: str | None = None) -> DataFrame:
    """The newest row per key of a table written with :func:`keyed_append`.

    Rows of one write are ranked by ``then_by`` (for example an arrival time);
    remaining ties go to the greatest row, so the result is deterministic. With
    ``schema`` (the table's columns without the write stamp), a table that has
    not been written yet reads as empty.
    """
    rows = load_or_empty(spark, location, fmt, f"{schema}, {WRITE_STAMP} BIGINT" if schema else None)
    values = [c for c in rows.columns if c not in keys and c != WRITE_STAMP and c not in (then_by or [])]
    ranked = [WRITE_STAMP, *(then_by or []), *values]
    newest = rows.groupBy(*keys).agg(F.max(F.struct(*ranked)).alias("_row"))
    return newest.select(*[F.col(c if c in keys else f"_row.{c}").alias(c) for c in rows.columns if c != WRITE_STAMP])


def load_or_empty(spark: SparkSession, location: str, fmt: str, schema: str | None) -> DataFrame:
    """The table at ``location``; with a ``schema``, an empty one where nothing has been written yet."""
    if schema is None:
        return spark.read.format(fmt).load(location)
    try:
        return spark.read.format(fmt).schema(schema).load(location)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_per_key(df: DataFrame, keys: list[str], order_by: str | list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` value(s).

    Planned as a partial and final aggregation, so a hot key is combined map-side
    before the shuffle instead of collecting its rows in one task.
    """
    order_cols = [order_by] if isinstance(order_by, str) else list(order_by)
    values = [c for c in df.columns if c not in keys]
    newest = F.max_by(F.struct(*values), F.struct(*order_cols)).alias("_row")
    return df.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def keyed_upsert(target: DataFrame, updates: DataFrame, keys: list[str], order_by: str | list[str]) -> DataFrame:
    """Apply keyed partial updates to a table.

    Per key the update with the greatest ``order_by`` wins. A winning update
    replaces the columns it carries, NULL included (an explicit NULL erases);
    columns it does not carry keep the target's value, and are NULL for keys new
    to the target. Keys with no update keep their row; no key is lost.
    """
    order_cols = [order_by] if isinstance(order_by, str) else list(order_by)
    carried = [c for c in updates.columns if c in target.columns and c not in keys]
    winners = (
        updates.select(*keys, *carried, *order_cols)
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*carried), F.struct(*order_cols)).alias("_u"))
        .select(*keys, F.lit(True).alias("_updated"), *[F.col(f"_u.{c}").alias(f"_u_{c}") for c in carried])
    )
    joined = target.join(winners, keys, "full_outer")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in carried:
            out.append(F.when(F.col("_updated"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def read_keyed_table(spark: SparkSession, location: str | None = None, fmt: str = "parquet",
                     options: dict | None = None) -> DataFrame:
    """A keyed table as a DataFrame: ``fmt='org.apache.spark.sql.cassandra'`` with
    ``keyspace`` and ``table`` options on a cluster with that connector, or a
    Parquet/ORC folder at ``location``. Predicates and projections applied
    afterwards (see :func:`keyed_scan`) are pushed to the source."""
    reader = spark.read.format(fmt).options(**(options or {}))
    return reader.load(location) if location else reader.load()


def keyed_scan(df: DataFrame, where: Column | None = None, columns: list[str] | None = None) -> DataFrame:
    """Scan a keyed table with an optional predicate and projection, both pushed to the source."""
    if where is not None:
        df = df.where(where)
    return df.select(*columns) if columns else df


def row_lines(df: DataFrame, key: str | None = None) -> DataFrame:
    """Each row as one text line '{col: value, ...}' in column order.

    Timestamps are written as 'yyyy-MM-ddTHH:mm:ssZ' in UTC and NULL as the text
    ``null``; line breaks inside a value as ``\\n`` and ``\\r``. With ``key``, the key column is kept next to the line.
    """
    from lodestar.functions.dates import iso_utc

    parts = []
    for field in df.schema.fields:
        c = F.col(field.name)
        text = iso_utc(c) if field.dataType.typeName() in ("timestamp", "timestamp_ntz") else c.cast("string")
        one_line = F.replace(F.replace(text, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
        parts.append(F.format_string(f"{field.name}: %s", one_line))
    line = F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}"))
    return df.select(*([key] if key else []), line.alias("value"))


def table_export_text(df: DataFrame, location: str) -> None:
    """Write every row of a keyed table as one text line (see :func:`row_lines`)."""
    row_lines(df).write.mode("errorifexists").text(location)
