"""Merging later deliveries into a keyed bronze table.

Every delivery is stored as a part of its own, ``<table>/delivery=<number>/``, with
the last row per key. A merge writes only that part and leaves all other files
alone; merging the same delivery again replaces its part by the same rows.
Readers take each key's row from its latest delivery. ``compact`` turns many parts
into one, in a new table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.dedupe import dedupe_last

PART = "delivery"


def merge_latest(table: str, delivery: DataFrame, number: int, key: str, order_col: str) -> None:
    """Insert or replace, per ``key``, the delivery's row with the largest ``order_col``.

    ``number`` identifies the delivery; a higher one takes precedence.
    """
    dedupe_last(delivery, key, order_col).drop(order_col).write.mode("overwrite").parquet(
        f"{table.rstrip('/')}/{PART}={number}")


def read_merged(spark: SparkSession, table: str, key: str) -> DataFrame:
    """The current row of every key."""
    return dedupe_last(spark.read.parquet(table), key, PART).drop(PART)


def compact(spark: SparkSession, table: str, key: str, target: str) -> None:
    """Write the current rows as the only part of the new table ``target``.

    The part has the number of the latest delivery, so later ones go on from it.
    """
    newest = spark.read.parquet(table).agg(F.max(PART)).first()[0]
    read_merged(spark, table, key).write.parquet(f"{target.rstrip('/')}/{PART}={newest}")
