"""Deduplication by key without collecting groups or shuffling whole rows.

Most keys occur once. Both operators first find the repeated ones from the key
(and order) column alone, and write that narrow table. Only rows with such a key
need a closer look; while the table is small, Spark broadcasts it and the wide
rows stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.sources.scratch import materialize


def repeated_keys(df: DataFrame, key: str, *measures) -> DataFrame:
    """Keys (as ``_key``) of more than one row, with ``copies`` and other measures."""
    found = df.groupBy(F.col(f"`{key}`").alias("_key")).agg(F.count(F.lit(1)).alias("copies"), *measures)
    return materialize(df.sparkSession, found.filter(F.col("copies") > 1), "repeated-keys")


def dedupe_last(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep, for every ``key``, the row with the largest ``order_col``.

    ``order_col`` must differ between the rows of a key and never be null, such as
    a position in the file. Null keys count as one key.
    """
    last = repeated_keys(df, key, F.max(order_col).alias("_last"))
    return (df.join(last, F.col(f"`{key}`").eqNullSafe(F.col("_key")), "left")
            .filter(F.col("_last").isNull() | (F.col(order_col) == F.col("_last")))
            .select(*[F.col(f"`{c}`") for c in df.columns]))


def duplicate_versions(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring in more than one row: ``copies`` (rows) and ``versions``
    (distinct full rows; nulls equal nulls and NaN equals NaN, as in grouping).

    Rows with a repeated key are collapsed by grouping on every column, and the
    per-key totals come from that (much smaller) table.
    """
    several = df.join(repeated_keys(df, key), F.col(f"`{key}`").eqNullSafe(F.col("_key")), "left_semi")
    per_row = several.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy(key).agg(F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions"))
