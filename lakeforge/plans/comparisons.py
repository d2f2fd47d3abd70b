"""Fair comparisons of mean scores: municipalities and exam years, allowing for who their candidates are."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.cleaning import clip_scores, decode_codebook
from lakeforge.operators.dedupe import dedupe_last
from lakeforge.operators.ordering import with_file_position
from lakeforge.sources.scratch import materialize
from lakeforge.sources.tables import registrations

BACKGROUND = ["TP_SEXO", "TP_FAIXA_ETARIA", "TP_COR_RACA", "TP_ESCOLA", "Q001", "Q002", "Q006"]
PROFILE = ["TP_SEXO", "TP_FAIXA_ETARIA", "TP_ESCOLA", "Q002"]
SCORES = ["NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC", "NU_NOTA_MT", "NU_NOTA_REDACAO"]
PENALTY = 20.0


def group_effects(rows: DataFrame, group: str, value: str, background: Sequence[str], penalty: float = PENALTY) -> DataFrame:
    """How far each ``group`` lies above or below what its rows' background predicts.

    ``value`` is modelled as a constant plus one effect for every label of every background
    column, plus one for the group. The effects minimise the squared errors plus ``penalty``
    times the sum of squared effects, so a small group stays near 0. Rows with a null group
    or value are left out; a null label is a label. Returns ``group``, ``rows``, ``total`` (of the
    values) and ``effect``.

    The group effects are eliminated from the equations, each by its own sums. What remains
    has one unknown per label; tasks add up its coefficients, and the driver solves it
    exactly. The background columns must therefore be coded: the number of labels, not of
    rows or groups, bounds the equations.
    """
    spark = rows.sparkSession
    labels = [F.coalesce(F.concat(F.lit(f"{c}="), F.col(c)), F.lit(c)) for c in background]
    cells = materialize(spark, rows.filter(F.col(group).isNotNull() & F.col(value).isNotNull())
                        .groupBy(F.col(group).alias("group"), F.array(F.lit(""), *labels).alias("labels"))
                        .agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total")), "background-cells")
    by_label = cells.select("group", F.explode("labels").alias("label"), "n", "total").groupBy("group", "label").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"))
    constant = F.col("label") == ""
    groups = materialize(spark, by_label.groupBy("group").agg(
        F.max(F.when(constant, F.col("n"))).alias("rows"), F.max(F.when(constant, F.col("total"))).alias("total"),
        F.collect_list(F.struct("label", "n")).alias("counts")), "group-sums")

    share = 1 / (F.col("rows") + penalty)
    own = cells.select(F.explode("labels").alias("a"), "labels", "n", "total")
    shared = groups.select(F.explode("counts").alias("x"), "counts", "total", share.alias("share"))
    squares = (own.select("a", F.explode("labels").alias("b"), F.col("n").cast("double").alias("v"))
               .union(shared.select("x", "share", F.explode("counts").alias("y"))
                      .select("x.label", "y.label", -F.col("x.n") * F.col("y.n") * F.col("share"))))
    sums = own.select("a", F.lit(None).cast("string").alias("b"), F.col("total").alias("v")).union(
        shared.select("x.label", F.lit(None), -F.col("x.n") * F.col("total") * F.col("share")))
    found = squares.union(sums).groupBy("a", "b").agg(F.sum("v").alias("v")).collect()

    place = {name: k for k, name in enumerate(sorted({r.a for r in found}))}
    matrix, right = np.zeros((len(place), len(place))), np.zeros(len(place))
    for r in found:
        if r.b is None:
            right[place[r.a]] = r.v
        else:
            matrix[place[r.a], place[r.b]] = r.v
    matrix += np.diag([penalty if name else 0.0 for name in place])
    solved = np.linalg.solve(matrix, right)
    effects = spark.createDataFrame([(name, float(solved[k])) for name, k in place.items()], "label string, effect double")
    predicted = (groups.select("group", F.inline("counts")).join(effects, "label").groupBy("group")
                 .agg(F.sum(F.col("n") * F.col("effect")).alias("predicted")))
    return groups.join(predicted, "group").select(
        F.col("group").alias(group), "rows", "total", ((F.col("total") - F.col("predicted")) * share).alias("effect"))


def municipality_value_added(spark: SparkSession, base: str) -> DataFrame:
    """Mean math score of every school municipality, as it is and allowing for its candidates' background."""
    rows = with_file_position(registrations(spark, base), "_pos").select(
        "NU_INSCRICAO", "_pos", "CO_MUNICIPIO_ESC", "NU_NOTA_MT", *BACKGROUND)
    clean = clip_scores(decode_codebook(dedupe_last(rows, "NU_INSCRICAO", "_pos")))
    found = materialize(spark, group_effects(clean, "CO_MUNICIPIO_ESC", "NU_NOTA_MT", BACKGROUND), "municipality-effects")
    total, n = found.agg(F.sum("total"), F.sum("rows")).first()
    return found.select("CO_MUNICIPIO_ESC", F.col("rows").alias("candidates"), (F.col("total") / F.col("rows")).alias("mean_math"),
                        (F.lit(total / n if n else None).cast("double") + F.col("effect")).alias("adjusted_mean"))


def _score_cells(rows: DataFrame, keys: Sequence[str], scores: Sequence[str]) -> DataFrame:
    """Number ``n`` and sum ``total`` of the non-null scores of every combination of ``keys``, by ``score_column``."""
    sums = rows.groupBy(*keys).agg(*[f(c).alias(f"{name}_{c}") for c in scores for name, f in (("n", F.count), ("total", F.sum))])
    return sums.select(*keys, F.inline(F.array(*[F.struct(
        F.lit(c).alias("score_column"), F.col(f"n_{c}").alias("n"), F.col(f"total_{c}").alias("total")) for c in scores])))


def adjusted_trend(rows: DataFrame, standard: DataFrame, period: str = "NU_ANO", profile: Sequence[str] = PROFILE,
                   scores: Sequence[str] = SCORES) -> DataFrame:
    """Mean scores by period, as they are and as they would be with the profiles of ``standard``.

    A profile is a combination of the columns ``profile``, null being a value like any other.
    ``adjusted_mean`` weighs the mean of each profile that the period has by how often the profile
    occurs in ``standard``; ``covered_share`` is the part of ``standard`` with such a profile. Rows
    with a null period are left out. Both tables are reduced to sums per profile before they meet.
    """
    cells = _score_cells(rows.filter(F.col(period).isNotNull()), [period, *profile], scores)
    weights = _score_cells(standard, profile, scores).withColumnRenamed("n", "w").drop("total").alias("standard")
    same = reduce(lambda a, b: a & b, [F.col(f"cells.{c}").eqNullSafe(F.col(f"standard.{c}")) for c in ("score_column", *profile)])
    w = F.when(F.col("n") > 0, F.col("w"))
    found = (cells.alias("cells").join(weights, same, "left").groupBy(period, "cells.score_column").agg(
        F.sum("n").alias("scores"), F.sum("total").alias("total"), F.sum(w * F.col("total") / F.col("n")).alias("weighted"),
        F.coalesce(F.sum(w), F.lit(0)).alias("covered")))
    whole = weights.groupBy("score_column").agg(F.sum("w").alias("whole"))
    return found.join(whole, "score_column", "left").select(
        period, "score_column", "scores", F.try_divide("total", "scores").alias("mean_score"),
        F.try_divide("weighted", "covered").alias("adjusted_mean"), F.try_divide("covered", "whole").alias("covered_share"))
