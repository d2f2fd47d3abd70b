"""Releasing candidates' scores so that nobody stands alone with their profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge import presets
from lakeforge.functions import columns as C
from lakeforge.operators.cleaning import clip_scores, decode_codebook
from lakeforge.operators.dedupe import dedupe_last
from lakeforge.operators.ordering import with_file_position
from lakeforge.sinks import catalog
from lakeforge.sources.scratch import materialize, scratch_dir
from lakeforge.sources.tables import registrations

PROFILE = ["TP_SEXO", "TP_FAIXA_ETARIA", "TP_COR_RACA"]
SCORES = ["NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC", "NU_NOTA_MT", "NU_NOTA_REDACAO"]
LEAST_GROUP = 10


def coarsen_places(rows: DataFrame, place: str, profile: Sequence[str], lengths: Sequence[int] = (2, 1),
                   least: int = LEAST_GROUP) -> DataFrame:
    """Shorten each row's ``place`` until at least ``least`` rows share it and their ``profile``.

    Rows are released with their whole place code where enough share it. The others are
    grouped by its first characters, as many as each of ``lengths`` says in turn, and at last
    without a place (null). Rows without a place take part in that last step only. Rows that
    are still too few are withheld. All steps work on counts per place and profile; the rows
    themselves are only joined with the outcome.
    """
    cells = rows.groupBy(place, *profile).agg(F.count(F.lit(1)).alias("_n"))
    cells = cells.withColumns({"_released": F.lit(False), "_place": F.lit(None).cast("string")})
    whole = F.col(place)
    steps: list[Column] = [whole, *[F.substring(whole, 1, n) for n in lengths], F.lit(None).cast("string")]
    for k, shorter in enumerate(steps):
        last = k == len(steps) - 1
        waiting = ~F.col("_released") if last else ~F.col("_released") & whole.isNotNull()
        together = F.sum(F.when(waiting, F.col("_n"))).over(Window.partitionBy(shorter, *profile))
        cells = (cells.withColumn("_now", waiting & (together >= least))
                 .withColumns({"_place": F.when(F.col("_now"), shorter).otherwise(F.col("_place")),
                               "_released": F.col("_released") | F.col("_now")}))
    outcome = materialize(rows.sparkSession, cells.filter("_released").select(
        F.struct(place, *profile).alias("_cell"), "_place"), "released-places")
    return (rows.join(outcome, F.struct(place, *profile).eqNullSafe(F.col("_cell")))
            .withColumn(place, F.col("_place")).select(*rows.columns))


def anonymised_release(spark: SparkSession, base: str, database: str = "gold_release") -> DataFrame:
    """Scores by place and profile, without registration numbers, published as a gold table.

    The last delivered row of every registration counts. Rows lie in order of place and profile, so
    their order tells nothing about the deliveries.
    """
    rows = with_file_position(registrations(spark, base), "_pos").select(
        "NU_INSCRICAO", "_pos", presets.PLACE_CODE_COLUMN, *PROFILE, *SCORES)
    code = C.zero_pad(F.col(presets.PLACE_CODE_COLUMN), presets.PLACE_CODE_WIDTH, T.LongType())
    clean = clip_scores(decode_codebook(dedupe_last(rows, "NU_INSCRICAO", "_pos"))).select(code.alias("place"), *PROFILE, *SCORES)
    released = coarsen_places(clean, "place", PROFILE).orderBy("place", *PROFILE, *SCORES)
    catalog.publish_dataframe(spark, released, database, "anonymised_release", scratch_dir(spark, "gold"))
    return catalog.read_published(spark, database, "anonymised_release")
