"""Gold tables built from the cleaned registrations: the performance cube, and one table per delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge import presets
from lakeforge.operators.cleaning import column_group, silver_transform
from lakeforge.operators.dedupe import dedupe_last
from lakeforge.operators.ordering import with_file_position
from lakeforge.plans.pipeline import prefix_scan
from lakeforge.sinks import catalog
from lakeforge.sinks.files import overwrite_parquet
from lakeforge.sources.scratch import scratch_dir
from lakeforge.sources.tables import registrations

DIMENSIONS = ["TP_SEXO", "TP_COR_RACA", "TP_FAIXA_ETARIA", "TP_ESCOLA", "Q006"]
MEASURES = {"mean_cn": "NU_NOTA_CN", "mean_ch": "NU_NOTA_CH", "mean_lc": "NU_NOTA_LC", "mean_mt": "NU_NOTA_MT",
            "mean_essay": "NU_NOTA_REDACAO", "mean_capital": "CAPITAL_ECONOMICO"}


def performance_cube(fact: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Candidates, attendance and mean scores for every combination of the dimensions, with all subtotals.

    A dimension that is null stands for all its values; missing labels count as the
    default label. Rows are first added up per full combination, and only these sums
    are taken to the 2^n sets of dimensions. Means come from sums and counts, so
    subtotals agree with their parts.
    """
    labels = [F.coalesce(F.col(d), F.lit(presets.DEFAULT_LABEL)).alias(d) for d in dimensions]
    totals = {"candidates": F.count(F.lit(1)), "present_day2": F.count_if(F.col("TP_PRESENCA_MT") == "Presente")}
    for name, c in MEASURES.items():
        totals |= {f"{name}_sum": F.sum(c), f"{name}_count": F.count(c)}
    cells = fact.groupBy(*labels).agg(*[total.alias(name) for name, total in totals.items()])
    cube = cells.cube(*dimensions).agg(*[F.sum(name).alias(name) for name in totals])
    return cube.filter(F.col("candidates").isNotNull()).select(
        *dimensions, "candidates", "present_day2",
        *[F.try_divide(f"{name}_sum", f"{name}_count").alias(name) for name in MEASURES])


def socioeconomic_performance_cube(spark: SparkSession, base: str, database: str = "gold_cube") -> DataFrame:
    """The performance cube of the last delivered row of every registration, published as a gold table."""
    rows = silver_transform(with_file_position(registrations(spark, base), "_pos"))
    fact = dedupe_last(rows.select("NU_INSCRICAO", "_pos", "TP_PRESENCA_MT", *DIMENSIONS, *MEASURES.values()), "NU_INSCRICAO", "_pos")
    catalog.publish_dataframe(spark, performance_cube(fact), database, "performance_cube", scratch_dir(spark, "gold"))
    return catalog.read_published(spark, database, "performance_cube")


def publish_deliveries(spark: SparkSession, bronze: str, deliveries: Sequence[str], silver: str,
                       database: str, warehouse: str) -> list[catalog.Published]:
    """Clean each delivery's chunks into a silver folder and a gold table, both of exactly its name.

    A delivery's chunks are the files ``<delivery>_chunk_*.parquet`` of ``bronze``. One without
    files gives neither a folder nor a table.
    """
    for name in deliveries:
        chunks = prefix_scan(spark, bronze, f"{name}_chunk_")
        if chunks is not None:
            overwrite_parquet(column_group(silver_transform(chunks), "fato_principal"), f"{silver.rstrip('/')}/{name}")
    return catalog.publish_folders(spark, silver, database, warehouse)
