"""Loading the exports of several exam years, whose headers differ, as one table.

Every file is read by its own header: fields belong to columns by name, so neither the
order of a file's columns nor the other files change its rows. Files with the same header
form a layout. The lines are classified once and stored by layout; each layout is then
parsed and cleaned on its own partition. Only the distinct header lines reach the driver,
and the plan grows with their number, not with the number of files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge import presets
from lakeforge.operators.cleaning import silver_transform
from lakeforge.plans.common import FACT_COLUMNS, scratch_dir
from lakeforge.sinks import files
from lakeforge.sources import exports


@dataclass(frozen=True)
class StagedExports:
    """Classified lines, stored by ``layout``, and the column names of every layout."""

    lines: DataFrame
    layouts: dict[str, list[str]]


def stage_exports(spark: SparkSession, lines: DataFrame) -> StagedExports:
    """Classify export lines against their own file's header and store them by layout.

    ``lines`` has ``file_name``, ``line_no`` and ``line``.
    """
    layout = F.coalesce(F.md5("header"), F.lit("none"))
    path = scratch_dir(spark, "export-layouts")
    (exports.classify_lines(lines).withColumn("layout", layout).drop("header")
     .write.partitionBy("layout").parquet(path))
    staged = spark.read.schema("file_name string, line_no long, line string, kind string, field_count long, layout string").parquet(path)
    heads = staged.filter(F.col("kind") == "header").groupBy("layout").agg(F.min("line").alias("line")).collect()
    return StagedExports(staged, {r["layout"]: exports.header_fields(r["line"]) for r in heads})


def clean_layout(staged: StagedExports, layout: str, schema: T.StructType) -> DataFrame:
    """The cleaned data rows of one layout: ``file_name`` and the columns of the fact table.

    A column takes the type that ``schema`` gives it. One that the header lacks is null. The
    economic-capital index counts the scored assets that the header has, and without
    an income band leaves the income out.
    """
    names = staged.layouts[layout]
    data = staged.lines.filter((F.col("layout") == layout) & (F.col("kind") == "data")).select("file_name", "line")
    known = [f.name for f in schema.fields]
    rows = exports.type_fields(exports.split_fields(data, names, wanted=known), schema)
    clean = silver_transform(rows, assets=[a for a in presets.SCORED_ASSETS if a in rows.columns])
    types = fact_schema(data.sparkSession, schema)
    return clean.select("file_name", *[
        (F.col(f"`{f.name}`") if f.name in clean.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in types.fields])


def fact_schema(spark: SparkSession, schema: T.StructType) -> T.StructType:
    """Columns of the fact table when every column of ``schema`` is there."""
    return silver_transform(spark.createDataFrame([], schema)).select(*FACT_COLUMNS).schema


def load_fact_table(spark: SparkSession, staged: StagedExports, schema: T.StructType, table: str, quarantine: str) -> DataFrame:
    """Write the cleaned rows of all exports to ``table`` and all other lines to ``quarantine``.

    Both are replaced. A quarantined line is kept as it is, with the reason. Returns the
    fact table as read back.
    """
    bad = staged.lines.filter(~F.col("kind").isin("header", "data"))
    files.overwrite_parquet(bad.select("file_name", "line_no", "line", F.col("kind").alias("reason"), "field_count"), quarantine)
    none = spark.createDataFrame([], T.StructType([T.StructField("file_name", T.StringType()), *fact_schema(spark, schema).fields]))
    parts = [clean_layout(staged, layout, schema) for layout in sorted(staged.layouts)]
    files.overwrite_parquet(reduce(DataFrame.unionByName, parts) if parts else none, table)
    return spark.read.parquet(table)


REASONS = ("blank", "repeated_header", "too_few_fields", "too_many_fields")


def load_report(spark: SparkSession, staged: StagedExports, known: Sequence[str]) -> DataFrame:
    """What became of every file's lines, and how its header differs from the ``known`` columns.

    ``lines`` leaves the header out and is the sum of ``data_rows`` and the lines set aside
    for each reason. Column names compare exactly and are sorted; each is listed once.
    """
    def count(kind: str, name: str) -> F.Column:
        return F.count_if(F.col("kind") == kind).alias(name)

    differences = [(layout, sorted(set(known) - set(names)), sorted(set(names) - set(known)))
                   for layout, names in staged.layouts.items()]
    columns = spark.createDataFrame(differences, "layout string, missing_columns array<string>, extra_columns array<string>")
    return (staged.lines.groupBy("file_name", "layout")
            .agg(F.count_if(F.col("kind") != "header").alias("lines"), count("data", "data_rows"), *[count(r, r) for r in REASONS])
            .join(columns, "layout").drop("layout"))
