"""Writing jobs over the registrations that need no prepared input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeforge.operators import cleaning as ops
from lakeforge.plans.common import REPORT_COLUMNS, project, scratch_dir
from lakeforge.sinks import files
from lakeforge.sources.tables import registrations

# Extra groups that show partial and empty groups being handled.
DEMO_GROUPS = {
    "parcial": ["NU_INSCRICAO", "Q006", "NAO_EXISTE"],
    "vazio": ["NAO_EXISTE"],
}


def csv_export(spark: SparkSession, base: str) -> DataFrame:
    """Decoded registrations exported as ';'-separated Latin-1 text and read back."""
    decoded = ops.decode_codebook(registrations(spark, base))
    dst = scratch_dir(spark, "csv_export")
    files.export_csv(spark, decoded, dst)
    return project(files.read_csv_export(spark, dst, decoded.schema), REPORT_COLUMNS)


def write_column_groups(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned table split into the silver groups plus a partial and an empty
    group; one row per written group with its columns and row count."""
    from lakeforge import presets
    clean = ops.silver_transform(registrations(spark, base))
    groups = dict(presets.COLUMN_GROUPS) | DEMO_GROUPS
    dst = scratch_dir(spark, "groups")
    written = files.write_column_groups(clean, groups, dst)
    rows = []
    for g, cols in written.items():
        n = spark.read.parquet(f"{dst}/{g}").count()
        rows.append((g, cols, len(cols), n))
    return spark.createDataFrame(rows, T.StructType([
        T.StructField("group_name", T.StringType()), T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("column_count", T.LongType()), T.StructField("row_count", T.LongType())]))
