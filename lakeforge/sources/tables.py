"""Reading the lake's named Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` (a file or a dataset directory)."""
    return spark.read.parquet(table_path(base, name))


def registrations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "registrations")


def municipalities(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "municipalities")


def lake_objects(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lake_objects")


def codebook_entries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "codebook_entries")


def csv_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "csv_lines")
