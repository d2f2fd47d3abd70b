"""A gold table of scores per school state that follows the stream of registrations.

A re-delivered registration replaces what its earlier copy contributed. Each batch keeps its
registrations' latest copies in a table, with the earlier copies that they replace. It takes the
old values out and puts the new ones in, on top of the totals of the batch before. Both are written
to folders of the batch's own number, so a batch that is replayed after a stop writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.functions import columns as C
from lakeforge.sinks import catalog
from lakeforge.sources.paths import decoded
from lakeforge.sources.scratch import materialize
from lakeforge.streaming.jobs import run

# Scores are added up as decimals, which take a value out again exactly, in any order.
EXACT = "decimal(22,12)"
TOTALS = ["candidates", "present_day2", "math_scores", "math_total"]


def replace_copies(batch: DataFrame, known: DataFrame | None) -> DataFrame:
    """The latest ``copy`` of every registration of a batch that is newer than all ``known`` copies, and the ``old`` one.

    A copy begins with its file and row: the latest is the one furthest on in the file whose name
    sorts last, however the stream is cut into batches.
    """
    latest = batch.groupBy("NU_INSCRICAO").agg(F.max("copy").alias("copy"))
    if known is None:
        return latest.withColumn("old", F.lit(None).cast(latest.schema["copy"].dataType))
    latest = materialize(batch.sparkSession, latest, "latest-copies")
    keys = latest.select(F.col("NU_INSCRICAO").alias("_key"))
    same = F.col("NU_INSCRICAO").eqNullSafe(F.col("_key"))
    old = known.join(keys, same, "left_semi").groupBy(F.col("NU_INSCRICAO").alias("_key")).agg(F.max("copy").alias("old"))
    return latest.join(old, same, "left").filter("old IS NULL OR copy > old").drop("_key")


def state_scores(spark: SparkSession, source: str, schema: T.StructType, totals: str, checkpoint: str, database: str,
                 table: str, warehouse: str, files_per_batch: int = 1000) -> None:
    """Bring the gold table up to date with all registration files that have arrived in ``source``.

    Files must be named in the order of their delivery. ``totals`` keeps the sums and the copies of
    every batch and belongs to ``checkpoint``; both are needed to resume.
    """
    score = C.clip(C.coerce_numeric("NU_NOTA_MT", schema["NU_NOTA_MT"].dataType), 0, 1000)
    copies = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source).select(
        "NU_INSCRICAO", F.struct(
            decoded(F.col("_metadata.file_name")).alias("file"), F.col("_metadata.row_index").alias("row"), "SG_UF_ESC",
            F.coalesce((F.col("TP_PRESENCA_MT") == 1).cast("int"), F.lit(0)).alias("present"), score.alias("score")).alias("copy")))

    def add_up(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        known = session.read.parquet(f"{totals}/copies").filter(F.col("batch") < number).drop("batch", "old") if number else None
        mine = f"{totals}/copies/batch={number}"
        replace_copies(batch, known).write.mode("overwrite").parquet(mine)
        replaced = session.read.parquet(mine)
        changes = replaced.select("copy.*", F.lit(1).alias("change")).union(
            replaced.filter("old IS NOT NULL").select("old.*", F.lit(-1).alias("change")))
        change = F.col("change")
        new = changes.select("SG_UF_ESC", change.cast("long").alias("candidates"), (change * F.col("present")).cast("long").alias("present_day2"),
                             F.when(F.col("score").isNotNull(), change).otherwise(0).cast("long").alias("math_scores"),
                             (F.coalesce(F.col("score"), F.lit(0.0)).cast(EXACT) * change).cast("decimal(38,12)").alias("math_total"))
        if number:
            new = new.unionByName(session.read.parquet(f"{totals}/{number - 1}"))
        (new.groupBy("SG_UF_ESC").agg(*[F.sum(c).cast("decimal(38,12)" if c == "math_total" else "long").alias(c) for c in TOTALS])
         .filter("candidates > 0").write.mode("overwrite").parquet(f"{totals}/{number}"))
        current = session.read.parquet(f"{totals}/{number}").select(
            "SG_UF_ESC", "candidates", "present_day2", "math_scores",
            F.try_divide(F.col("math_total").cast("double"), "math_scores").alias("mean_math"))
        catalog.publish_dataframe(session, current, database, table, warehouse)

    run(copies.writeStream.foreachBatch(add_up), checkpoint)
