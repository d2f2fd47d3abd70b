"""Aggregate reports over the cleaned (silver) registrations.

Every report here is a hash aggregate with map-side partial aggregation, so a
hot group (one school municipality holds a large share of rows) is combined
inside each task before the shuffle and never lands whole in one task. Ordered
statistics (deciles, exact quartiles) first collapse rows to distinct values —
a bounded domain — and only then run a window over that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge import presets
from lakeforge.functions import columns as C
from lakeforge.operators.cleaning import silver_transform
from lakeforge.operators.ordering import with_file_position
from lakeforge.plans.common import SILVER_COLUMNS, project
from lakeforge.plans.registrations import cleaned
from lakeforge.sources.tables import municipalities, registrations



def _mean(c: str) -> F.Column:
    return F.avg(F.col(c))


def capital_index_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Rows, indexed rows and mean economic-capital index per school state."""
    df = cleaned(spark, base)
    return df.groupBy(presets.STATE_PART_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(presets.INDEX_COLUMN).alias("indexed_rows"),
        _mean(presets.INDEX_COLUMN).alias("mean_capital"),
    )


def scores_by_income_band(spark: SparkSession, base: str) -> DataFrame:
    """Mean clipped scores per decoded income band label."""
    df = cleaned(spark, base)
    return df.groupBy("Q006").agg(
        F.count(F.lit(1)).alias("rows"),
        *[_mean(f"NU_NOTA_{s}").alias(f"mean_{s.lower()}") for s in presets.SUBJECTS + ["REDACAO"]],
    )


def attendance_by_subject(spark: SparkSession, base: str) -> DataFrame:
    """Candidates per attendance label for each subject, with the share of the subject."""
    df = cleaned(spark, base)
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("subject"), F.col(f"TP_PRESENCA_{s}").alias("attendance"))
        for s in presets.SUBJECTS])).alias("a")).select("a.*")
    counts = stacked.groupBy("subject", "attendance").agg(F.count(F.lit(1)).alias("rows"))
    # Every subject covers every row, so the subject total is the row count of the
    # table; a per-subject window over at most a handful of labels is tiny.
    total = F.sum("rows").over(Window.partitionBy("subject"))
    return counts.withColumn("share", F.col("rows") / total)


def essay_status_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Rows and mean essay score per decoded essay status."""
    df = cleaned(spark, base)
    return df.groupBy("TP_STATUS_REDACAO").agg(
        F.count(F.lit(1)).alias("rows"), _mean("NU_NOTA_REDACAO").alias("mean_redacao"))


def asset_ownership_rates(spark: SparkSession, base: str) -> DataFrame:
    """Answered, owning and owning share for each of the fifteen asset questions."""
    df = cleaned(spark, base)
    aggs = []
    for q in presets.ASSET_QUESTIONS:
        aggs.append(F.count(q).alias(f"{q}_answered"))
        aggs.append(F.sum(C.membership_flag(q, presets.OWNED_ANSWERS)).alias(f"{q}_owning"))
    wide = df.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(q).alias("asset"), F.col(f"{q}_answered").alias("answered"),
                 F.coalesce(F.col(f"{q}_owning"), F.lit(0)).cast("bigint").alias("owning"))
        for q in presets.ASSET_QUESTIONS])).alias("a")).select("a.*")
    return long.withColumn("share", F.when(F.col("answered") > 0, F.col("owning") / F.col("answered")))


def capital_index_deciles(spark: SparkSession, base: str) -> DataFrame:
    """Deciles of the economic-capital index (ties share a decile) with mean math score.

    Rows are first collapsed per distinct index value (the index has a small
    finite domain), then a window over those values gives each value the count
    of rows strictly below it.
    """
    df = cleaned(spark, base).filter(F.col(presets.INDEX_COLUMN).isNotNull())
    per_value = df.groupBy(presets.INDEX_COLUMN).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("NU_NOTA_MT").alias("sum_mt"),
        F.count("NU_NOTA_MT").alias("n_mt"),
    )
    w = Window.orderBy(presets.INDEX_COLUMN)
    ranked = per_value.select(
        "*",
        (F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")).alias("below"),
        F.sum("n").over(Window.partitionBy()).alias("total"),
    ).withColumn("decile", (F.floor(F.col("below") * 10 / F.col("total")) + 1).cast("bigint"))
    return ranked.groupBy("decile").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.min(presets.INDEX_COLUMN).alias("min_index"),
        F.max(presets.INDEX_COLUMN).alias("max_index"),
        (F.sum("sum_mt") / F.sum("n_mt")).alias("mean_mt"),
    )


def top_municipalities_by_mean_score(spark: SparkSession, base: str, top: int = 20,
                                     min_rows: int = 30) -> DataFrame:
    """The ``top`` school municipalities by mean objective-test score.

    Only rows with all four subject scores count; a municipality needs
    ``min_rows`` of them. The ranking is a top-k (TakeOrderedAndProject), and
    names come from the reference list through a size-checked broadcast join.
    """
    reg = registrations(spark, base)
    df = silver_transform(reg.select(F.col(presets.PLACE_CODE_COLUMN).alias("code_raw"), *reg.columns))
    subj = [f"NU_NOTA_{s}" for s in presets.SUBJECTS]
    scored = df.filter(F.col("code_raw").isNotNull())
    for c in subj:
        scored = scored.filter(F.col(c).isNotNull())
    per_code = scored.groupBy(F.col("code_raw").alias(presets.PLACE_CODE_COLUMN)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(sum(F.col(c) for c in subj) / len(subj)).alias("mean_score"),
    ).filter(F.col("rows") >= min_rows)
    best = per_code.orderBy(F.desc("mean_score"), F.asc(presets.PLACE_CODE_COLUMN)).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("mean_score"), F.asc(presets.PLACE_CODE_COLUMN))).cast("bigint"))
    names = municipalities(spark, base).select(F.col("CO_MUNICIPIO").alias(presets.PLACE_CODE_COLUMN), "NO_MUNICIPIO")
    return ranked.join(names, presets.PLACE_CODE_COLUMN, "left").select(
        "rank", presets.PLACE_CODE_COLUMN, "NO_MUNICIPIO", "rows", "mean_score")


def score_histogram(spark: SparkSession, base: str, width: int = 50) -> DataFrame:
    """Rows per 50-point bin of each clipped score; 1000 falls in the last bin."""
    df = cleaned(spark, base)
    subjects = presets.SUBJECTS + ["REDACAO"]
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("subject"), F.col(f"NU_NOTA_{s}").alias("score")) for s in subjects
    ])).alias("a")).select("a.*").filter(F.col("score").isNotNull())
    last_bin = int(presets.SCORE_RANGE[1]) - width
    bin_start = F.least(F.floor(F.col("score") / width) * width, F.lit(last_bin)).cast("bigint")
    return stacked.groupBy("subject", bin_start.alias("bin_start")).agg(F.count(F.lit(1)).alias("rows"))


def scores_by_school_type(spark: SparkSession, base: str) -> DataFrame:
    """Mean math and essay scores per school type and administration labels."""
    df = cleaned(spark, base)
    return df.groupBy("TP_ESCOLA", "TP_DEPENDENCIA_ADM_ESC").agg(
        F.count(F.lit(1)).alias("rows"), _mean("NU_NOTA_MT").alias("mean_mt"),
        _mean("NU_NOTA_REDACAO").alias("mean_redacao"))


def practice_vs_regular_scores(spark: SparkSession, base: str) -> DataFrame:
    """Mean subject scores of practice sitters versus regular candidates."""
    df = cleaned(spark, base)
    return df.groupBy("IN_TREINEIRO").agg(
        F.count(F.lit(1)).alias("rows"),
        *[_mean(f"NU_NOTA_{s}").alias(f"mean_{s.lower()}") for s in presets.SUBJECTS])


def score_income_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of the index and the math score within each state.

    Computed from sums (partial-aggregatable) rather than a collected sample;
    null when fewer than two pairs or a variance is zero.
    """
    df = cleaned(spark, base).filter(
        F.col(presets.STATE_PART_COLUMN).isNotNull()
        & F.col(presets.INDEX_COLUMN).isNotNull() & F.col("NU_NOTA_MT").isNotNull())
    x, y = F.col(presets.INDEX_COLUMN), F.col("NU_NOTA_MT")
    g = df.groupBy(presets.STATE_PART_COLUMN).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"),
        F.corr(x, y).alias("r"),
    )
    ok = (F.col("pairs") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return g.select(presets.STATE_PART_COLUMN, "pairs", F.when(ok, F.col("r")).alias("correlation"))


def _math_by_state(spark: SparkSession, base: str) -> DataFrame:
    return cleaned(spark, base).filter(
        F.col(presets.STATE_PART_COLUMN).isNotNull() & F.col("NU_NOTA_MT").isNotNull()
    ).select(presets.STATE_PART_COLUMN, F.col("NU_NOTA_MT").alias("v"))


def score_percentiles_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Exact nearest-rank quartiles of the math score per school state.

    Rows are counted per (state, score) first: scores take few distinct values,
    so the window that accumulates counts per state runs over a small table, and
    a state holding a third of all rows costs no more than any other.
    The q-quantile is the smallest v with count(<= v) >= q * n, compared in
    integers (4 * cum >= k * n) to avoid rounding.
    """
    per_value = _math_by_state(spark, base).groupBy(presets.STATE_PART_COLUMN, "v").agg(
        F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(presets.STATE_PART_COLUMN).orderBy("v")
    cum = per_value.select(
        "*",
        F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
        F.sum("c").over(Window.partitionBy(presets.STATE_PART_COLUMN)).alias("n"),
    )
    def q(k: int) -> F.Column:
        return F.min(F.when(F.col("cum") * 4 >= F.col("n") * k, F.col("v")))
    return cum.groupBy(presets.STATE_PART_COLUMN).agg(
        F.first("n").cast("bigint").alias("n"), q(1).alias("p25"), q(2).alias("p50"), q(3).alias("p75"))


def approx_score_quantiles_by_state(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate math-score quartiles per state with a mergeable sketch.

    ``percentile_approx`` keeps a bounded-size summary per group and merges
    partial summaries across tasks; its rank error is at most n / accuracy.
    """
    df = _math_by_state(spark, base)
    g = df.groupBy(presets.STATE_PART_COLUMN).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("p"))
    return g.select(presets.STATE_PART_COLUMN, "n", F.col("p")[0].alias("p25"),
                    F.col("p")[1].alias("p50"), F.col("p")[2].alias("p75"))


def stratified_sample_by_state(spark: SparkSession, base: str, fraction: float = 0.01,
                               seed: int = 2023) -> DataFrame:
    """Keep each cleaned row independently with probability ``fraction``.

    With one rate for every state, independent per-row (Bernoulli) selection is
    a stratified sample of every state, null state included; no per-stratum
    bookkeeping and no shuffle are needed.
    """
    df = cleaned(spark, base)
    return project(df.filter(F.rand(seed) < fraction), SILVER_COLUMNS)


def essay_component_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Essays whose clipped total differs from the sum of the five components."""
    df = silver_transform(with_file_position(registrations(spark, base), "row_position"))
    comps = [f"NU_NOTA_COMP{i}" for i in range(1, 6)]
    ok = F.col("NU_NOTA_REDACAO").isNotNull()
    for c in comps:
        ok = ok & F.col(c).isNotNull()
    total = sum(F.col(c) for c in comps)
    return df.filter(ok).select("row_position", "NU_INSCRICAO", total.alias("component_sum"),
                                "NU_NOTA_REDACAO").filter(F.col("component_sum") != F.col("NU_NOTA_REDACAO"))


def state_registration_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows, distinct candidates, day-one attendance and mean index per reference state."""
    reg = registrations(spark, base)
    df = silver_transform(reg.select(F.col(presets.PLACE_CODE_COLUMN).alias("code_raw"),
                                     F.col("TP_PRESENCA_CH").alias("presence_ch_raw"), *reg.columns))
    states = municipalities(spark, base).select(F.col("CO_MUNICIPIO").alias("code_raw"), "SG_UF")
    joined = df.join(states, "code_raw", "left")
    return joined.groupBy("SG_UF").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("NU_INSCRICAO").alias("candidates"),
        F.count(F.when(F.col("presence_ch_raw") == 1, 1)).alias("present_day1"),
        _mean(presets.INDEX_COLUMN).alias("mean_capital"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over a ``cleaned`` view (the silver rows); tests compare with it.

CAPITAL_INDEX_BY_STATE_SQL = """
SELECT CO_UF_ESC, count(*) AS rows, count(CAPITAL_ECONOMICO) AS indexed_rows,
       avg(CAPITAL_ECONOMICO) AS mean_capital
FROM cleaned GROUP BY CO_UF_ESC"""

SCORES_BY_INCOME_BAND_SQL = """
SELECT Q006, count(*) AS rows, avg(NU_NOTA_CN) AS mean_cn, avg(NU_NOTA_CH) AS mean_ch,
       avg(NU_NOTA_LC) AS mean_lc, avg(NU_NOTA_MT) AS mean_mt, avg(NU_NOTA_REDACAO) AS mean_redacao
FROM cleaned GROUP BY Q006"""

ESSAY_STATUS_DISTRIBUTION_SQL = """
SELECT TP_STATUS_REDACAO, count(*) AS rows, avg(NU_NOTA_REDACAO) AS mean_redacao
FROM cleaned GROUP BY TP_STATUS_REDACAO"""

SCORES_BY_SCHOOL_TYPE_SQL = """
SELECT TP_ESCOLA, TP_DEPENDENCIA_ADM_ESC, count(*) AS rows, avg(NU_NOTA_MT) AS mean_mt,
       avg(NU_NOTA_REDACAO) AS mean_redacao
FROM cleaned GROUP BY TP_ESCOLA, TP_DEPENDENCIA_ADM_ESC"""

PRACTICE_VS_REGULAR_SCORES_SQL = """
SELECT IN_TREINEIRO, count(*) AS rows, avg(NU_NOTA_CN) AS mean_cn, avg(NU_NOTA_CH) AS mean_ch,
       avg(NU_NOTA_LC) AS mean_lc, avg(NU_NOTA_MT) AS mean_mt
FROM cleaned GROUP BY IN_TREINEIRO"""

SCORE_HISTOGRAM_SQL = """
SELECT subject, CAST(least(floor(score / 50) * 50, 950) AS BIGINT) AS bin_start, count(*) AS rows
FROM (SELECT 'CN' AS subject, NU_NOTA_CN AS score FROM cleaned UNION ALL
      SELECT 'CH', NU_NOTA_CH FROM cleaned UNION ALL SELECT 'LC', NU_NOTA_LC FROM cleaned UNION ALL
      SELECT 'MT', NU_NOTA_MT FROM cleaned UNION ALL SELECT 'REDACAO', NU_NOTA_REDACAO FROM cleaned)
WHERE score IS NOT NULL GROUP BY 1, 2"""

SCORE_PERCENTILES_BY_STATE_SQL = """
SELECT CO_UF_ESC, count(*) AS n,
       quantile_disc(NU_NOTA_MT, 0.25) AS p25, quantile_disc(NU_NOTA_MT, 0.5) AS p50,
       quantile_disc(NU_NOTA_MT, 0.75) AS p75
FROM cleaned WHERE CO_UF_ESC IS NOT NULL AND NU_NOTA_MT IS NOT NULL GROUP BY CO_UF_ESC"""

CAPITAL_INDEX_DECILES_SQL = """
WITH x AS (SELECT CAPITAL_ECONOMICO AS v, NU_NOTA_MT FROM cleaned WHERE CAPITAL_ECONOMICO IS NOT NULL),
n AS (SELECT count(*) AS total FROM x),
d AS (SELECT x.*, CAST(floor(10.0 * (SELECT count(*) FROM x y WHERE y.v < x.v) / n.total) + 1 AS BIGINT) AS decile
      FROM x, n)
SELECT decile, count(*) AS rows, min(v) AS min_index, max(v) AS max_index, avg(NU_NOTA_MT) AS mean_mt
FROM d GROUP BY decile"""

ATTENDANCE_BY_SUBJECT_SQL = """
WITH s AS (SELECT 'CN' AS subject, TP_PRESENCA_CN AS attendance FROM cleaned UNION ALL
           SELECT 'CH', TP_PRESENCA_CH FROM cleaned UNION ALL SELECT 'LC', TP_PRESENCA_LC FROM cleaned UNION ALL
           SELECT 'MT', TP_PRESENCA_MT FROM cleaned)
SELECT subject, attendance, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY subject) AS share
FROM s GROUP BY subject, attendance"""


def _with_cleaned(sql: str) -> str:
    """Make a statement over ``cleaned`` self-contained by defining it as a CTE."""
    from lakeforge.plans.registrations import SILVER_TRANSFORM_SQL
    body = sql.strip()
    cte = f"cleaned AS ({SILVER_TRANSFORM_SQL})"
    if body.upper().startswith("WITH "):
        return f"WITH {cte}, " + body[5:]
    return f"WITH {cte}\n{body}"


CAPITAL_INDEX_BY_STATE_SQL = _with_cleaned(CAPITAL_INDEX_BY_STATE_SQL)
SCORES_BY_INCOME_BAND_SQL = _with_cleaned(SCORES_BY_INCOME_BAND_SQL)
ESSAY_STATUS_DISTRIBUTION_SQL = _with_cleaned(ESSAY_STATUS_DISTRIBUTION_SQL)
SCORES_BY_SCHOOL_TYPE_SQL = _with_cleaned(SCORES_BY_SCHOOL_TYPE_SQL)
PRACTICE_VS_REGULAR_SCORES_SQL = _with_cleaned(PRACTICE_VS_REGULAR_SCORES_SQL)
SCORE_HISTOGRAM_SQL = _with_cleaned(SCORE_HISTOGRAM_SQL)
SCORE_PERCENTILES_BY_STATE_SQL = _with_cleaned(SCORE_PERCENTILES_BY_STATE_SQL)
CAPITAL_INDEX_DECILES_SQL = _with_cleaned(CAPITAL_INDEX_DECILES_SQL)
ATTENDANCE_BY_SUBJECT_SQL = _with_cleaned(ATTENDANCE_BY_SUBJECT_SQL)
