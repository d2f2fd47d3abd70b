"""Comparing the layers of the lake, chunk by chunk, from the files as they lie."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.sources import paths


def count_file_rows(spark: SparkSession, folder: str, suffix: str, name: str) -> DataFrame:
    """Rows of every output ``<stem><suffix>`` of ``folder``, a file or a folder of parts, as ``source_stem`` and ``name``.

    An output without rows has 0. Tasks list the files and read only their footers. The
    folder may be missing.
    """
    if not paths.exists(spark, folder):
        return spark.createDataFrame([], f"source_stem string, {name} long")

    def stem(path: Column) -> Column:
        return F.regexp_extract(path, rf"/([^/]+)\Q{suffix}\E(/[^/]*)?$", 1).alias("source_stem")

    files = {"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet"}
    listed = spark.read.format("binaryFile").options(**files).load(folder).select(stem(F.col("path")), F.lit(0).alias("n"))
    rows = spark.read.schema("none int").options(**files).parquet(folder).select(
        stem(paths.decoded(F.col("_metadata.file_path"))), F.lit(1).alias("n"))
    return (listed.union(rows).filter("source_stem != ''").groupBy("source_stem")
            .agg(F.sum("n").cast("long").alias(name)))


def compare_layers(spark: SparkSession, bronze: str, silver: str, groups: Sequence[str], prefix: str = "") -> DataFrame:
    """Rows of every chunk in bronze and in each silver group, and whether they agree.

    A count is null where the chunk has no output. ``status`` is 'no_bronze' without a bronze
    file; 'incomplete' if a group has no output or too few rows; 'excess' if one has too
    many; else 'complete'. Only chunks whose name begins with ``prefix`` are compared.
    """
    layers = [count_file_rows(spark, bronze, ".parquet", "bronze_rows")]
    layers += [count_file_rows(spark, f"{silver.rstrip('/')}/{g}", f"_{g}.parquet", f"{g}_rows") for g in groups]
    found = reduce(lambda a, b: a.join(b, "source_stem", "full"), layers).filter(F.col("source_stem").startswith(prefix))
    counts = [F.col(f"{g}_rows") for g in groups]
    short = reduce(lambda a, b: a | b, [c.isNull() | (c < F.col("bronze_rows")) for c in counts])
    over = reduce(lambda a, b: a | b, [c > F.col("bronze_rows") for c in counts])
    return found.withColumn("status", F.when(F.col("bronze_rows").isNull(), "no_bronze").when(short, "incomplete")
                            .when(over, "excess").otherwise("complete"))
