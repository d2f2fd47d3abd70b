"""Auditing cleaned chunks before they are published, so that a column lost in cleaning never reaches gold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge import presets
from lakeforge.sinks import catalog
from lakeforge.sources.scratch import materialize


def informed(column: str) -> Column:
    """Whether a value says anything: it is neither null nor the label for missing codes."""
    c = F.col(f"`{column}`")
    return c.isNotNull() & (c.cast("string") != presets.DEFAULT_LABEL)


def audit_chunks(rows: DataFrame, columns: Sequence[str], chunk: str = "source_stem") -> DataFrame:
    """Row count of every chunk, and its ``failed_columns``.

    A chunk fails on a column if no row of it is informed there, although at least half of the
    rows of all chunks together are. One scan counts informed values per chunk; only the
    totals, one number per column, reach the driver. A chunk without rows has nothing to
    audit and is left out.
    """
    counts = materialize(rows.sparkSession, rows.groupBy(chunk).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.array(*[F.count_if(informed(c)) for c in columns]).alias("informed")), "chunk-audit")
    totals = counts.agg(F.sum("row_count"), *[F.sum(F.col("informed")[k]) for k in range(len(columns))]).first()
    expected = [(k, c) for k, c in enumerate(columns) if totals[0] and 2 * totals[k + 1] >= totals[0]]
    failed = F.array(*[F.when(F.col("informed")[k] == 0, F.lit(c)) for k, c in expected]).cast("array<string>")
    return counts.select(chunk, "row_count", F.array_compact(failed).alias("failed_columns"))


def publish_passing(spark: SparkSession, rows: DataFrame, columns: Sequence[str], database: str, table: str,
                    warehouse: str, chunk: str = "source_stem") -> DataFrame:
    """Audit all chunks, then publish those that pass as one gold table, replacing the earlier one.

    Silver is only read, so chunks held back stay there for repair. If none passes, the table is
    empty. Returns the audit with ``published``.
    """
    audit = materialize(spark, audit_chunks(rows, columns, chunk).withColumn("published", F.size("failed_columns") == 0), "audit")
    passing = rows.join(audit.filter("published").select(chunk), chunk, "left_semi")
    catalog.publish_dataframe(spark, passing.select(*[F.col(f"`{c}`") for c in columns]), database, table, warehouse)
    return audit
