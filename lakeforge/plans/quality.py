"""Data-quality, profiling, deduplication and dimension queries over raw
registrations, the municipality list and the questionnaire dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge import presets
from lakeforge.functions import columns as C
from lakeforge.operators import cleaning as ops
from lakeforge.operators.dedupe import dedupe_last, duplicate_versions
from lakeforge.operators.ordering import with_file_position
from lakeforge.plans.common import REPORT_COLUMNS, SCORE_COLUMNS, materialize, project, scratch_dir
from lakeforge.sources.tables import codebook_entries, municipalities, registrations

DICTIONARY_COLUMNS = ["Q003", "Q004", "Q005", "Q007", "Q008", "Q009",
                      "Q014", "Q015", "Q017", "Q018", "Q020", "Q023"]

PLACE = presets.PLACE_CODE_COLUMN


def _stack(pairs: list[tuple[str, F.Column]], key: str, value: str) -> F.Column:
    """One struct per (name, value) pair, for ``explode`` into long format."""
    return F.explode(F.array(*[F.struct(F.lit(n).alias(key), v.alias(value)) for n, v in pairs]))


# ---------------------------------------------------------------- municipalities

def approx_distinct_registrations_by_municipality(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct registrations per school municipality."""
    df = registrations(spark, base).filter(F.col(PLACE).isNotNull())
    return df.groupBy(PLACE).agg(F.approx_count_distinct("NU_INSCRICAO", 0.01).alias("approx_registrations"))


def heavy_hitter_municipalities(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The ``top`` school municipalities by row count, in one aggregation pass.

    The count per code is a partial (map-side) aggregate, so the hot code is
    combined inside every task; the top-k is a TakeOrderedAndProject over the
    per-code table. Counts are exact, which is within any approximation bound.
    """
    counts = registrations(spark, base).filter(F.col(PLACE).isNotNull()).groupBy(PLACE).agg(
        F.count(F.lit(1)).alias("approx_rows"))
    order = [F.desc("approx_rows"), F.asc(PLACE)]
    best = counts.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
                       PLACE, "approx_rows")


def municipality_code_check(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct school municipality code: rows, presence in the list, state part."""
    counts = registrations(spark, base).filter(F.col(PLACE).isNotNull()).groupBy(PLACE).agg(
        F.count(F.lit(1)).alias("rows"))
    ref = municipalities(spark, base).select(F.col("CO_MUNICIPIO").alias(PLACE), F.lit(True).alias("in_reference"))
    t = T.LongType()
    return counts.join(ref, PLACE, "left").select(
        PLACE, "rows", F.coalesce(F.col("in_reference"), F.lit(False)).alias("in_reference"),
        F.substring(C.zero_pad(F.col(PLACE), presets.PLACE_CODE_WIDTH, t), 1, 2).alias("state_part"))


def municipality_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Reference name and state attached to every registration (left join)."""
    reg = registrations(spark, base).select("NU_INSCRICAO", PLACE, "NO_MUNICIPIO_ESC")
    ref = municipalities(spark, base).select(F.col("CO_MUNICIPIO").alias(PLACE), "NO_MUNICIPIO", "SG_UF")
    j = reg.join(ref, PLACE, "left")
    return j.select("NU_INSCRICAO", PLACE, "NO_MUNICIPIO", "SG_UF",
                    (F.col("NO_MUNICIPIO_ESC") == F.col("NO_MUNICIPIO")).alias("name_matches"))


# ---------------------------------------------------------------- questionnaire

def questionnaire_long_format(spark: SparkSession, base: str) -> DataFrame:
    """One row per answered question (sentinels nulled, null answers dropped)."""
    df = ops.nullify_sentinels(registrations(spark, base))
    pairs = [(q, F.col(q).cast("string")) for q in presets.QUESTIONNAIRE if q in df.columns]
    long = df.select("NU_INSCRICAO", _stack(pairs, "question", "answer").alias("a"))
    return long.select("NU_INSCRICAO", "a.question", "a.answer").filter(F.col("answer").isNotNull())


def codebook_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per preset codebook column: rows, null inputs, unmatched inputs and their codes.

    Rows are stacked to (column, code text, matched) and counted per distinct
    code first, so the list of unmatched codes is built from the small table of
    distinct codes rather than from rows.
    """
    df = registrations(spark, base)
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = []
    for c, mapping in presets.CODEBOOK.items():
        if c not in types:
            continue
        matched = C.lookup(F.col(c), mapping, types[c]).isNotNull()
        pairs.append((c, F.struct(C.integer_text(F.col(c), types[c]).alias("code"), matched.alias("matched"))))
    long = df.select(_stack(pairs, "column_name", "v").alias("a")).select(
        "a.column_name", F.col("a.v.code").alias("code"), F.col("a.v.matched").alias("matched"))
    per_code = long.groupBy("column_name", "code", "matched").agg(F.count(F.lit(1)).alias("n"))
    unmatched = F.col("code").isNotNull() & ~F.col("matched")
    return per_code.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("code").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.sum(F.when(unmatched, F.col("n"))), F.lit(0)).cast("bigint").alias("unmatched_rows"),
        F.array_sort(F.collect_list(F.when(unmatched, F.col("code")))).alias("unmatched_codes"),
    )


def dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Unambiguous dictionary entries: (variable, trimmed code) with one distinct label."""
    e = codebook_entries(spark, base).filter(F.col("label").isNotNull())
    g = e.groupBy("variable", F.trim(F.col("code")).alias("code")).agg(
        F.collect_set("label").alias("labels"))
    return g.filter(F.size("labels") == 1).select("variable", "code", F.col("labels")[0].alias("label"))


def dictionary_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Dictionary codes with two or more distinct labels (ambiguous to decode)."""
    e = codebook_entries(spark, base)
    g = e.groupBy("variable", F.trim(F.col("code")).alias("code")).agg(
        F.array_sort(F.collect_set("label")).alias("labels"), F.count(F.lit(1)).alias("entries"))
    return g.filter(F.size("labels") >= 2)


def decode_with(rows: DataFrame, entries: DataFrame, columns: list[str]) -> DataFrame:
    """Replace the values of ``columns`` by the labels that ``entries`` (variable,
    code, label; one label per code) gives them; others get the default label.

    The entries are written once and joined per column, so Spark chooses each
    join by their size in bytes and splits frequent codes where it has to shuffle.
    """
    entries = materialize(rows.sparkSession, entries.filter(F.col("variable").isin(columns)), "dictionary")
    types = {f.name: f.dataType for f in rows.schema.fields}
    for c in columns:
        labels = entries.filter(F.col("variable") == c).select(F.col("code").alias("_code"), F.col("label").alias("_label"))
        rows = rows.join(labels, C.integer_text(F.col(c), types[c]) == F.col("_code"), "left").withColumn(
            c, F.coalesce("_label", F.lit(presets.DEFAULT_LABEL))).drop("_code", "_label")
    return rows


def decode_by_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Decode the twelve questionnaire columns the preset codebook leaves coded."""
    reg = registrations(spark, base)
    cols = [c for c in DICTIONARY_COLUMNS if c in reg.columns]
    return decode_with(reg.select("NU_INSCRICAO", *cols), dictionary(spark, base), cols)


# ---------------------------------------------------------------- scores

def score_category(c: F.Column, data_type: T.DataType, lo: float = 0.0, hi: float = 1000.0) -> F.Column:
    """Quality class of a raw score: null, unparseable, nan, below_range, above_range or valid."""
    if isinstance(data_type, T.NumericType):
        d = c.cast("double")
        nan = F.isnan(d)
        unparseable = F.lit(False)
    else:
        s = F.trim(c.cast("string"))
        is_num = s.rlike(C.NUMBER_PATTERN)
        d = F.when(is_num, s.try_cast("double"))
        nan = ~is_num & (F.lower(s) == "nan")
        unparseable = ~is_num & ~nan
    return (F.when(c.isNull(), "null").when(unparseable, "unparseable").when(nan, "nan")
            .when(F.isnan(d), "nan").when(d < lo, "below_range").when(d > hi, "above_range")
            .otherwise("valid"))


CATEGORIES = ["null", "unparseable", "nan", "below_range", "above_range", "valid"]
REASONS = ["unparseable", "nan", "below_range", "above_range"]


def score_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Raw quality counts of each score column, from one aggregation pass."""
    df = registrations(spark, base)
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [c for c in SCORE_COLUMNS if c in types]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        cat = score_category(F.col(c), types[c])
        aggs += [F.count(F.when(cat == k, 1)).alias(f"{c}__{k}") for k in CATEGORIES]
    wide = df.agg(*aggs)
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("rows"),
                 *[F.col(f"{c}__{k}").alias(f"{k.split('_')[0]}_rows") for k in CATEGORIES])
        for c in cols])).alias("a")).select("a.*")
    return stacked


def score_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """One row per offending score cell, with its file position and reason."""
    df = with_file_position(registrations(spark, base), "row_position")
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = [(c, score_category(F.col(c), types[c])) for c in SCORE_COLUMNS if c in types]
    long = df.select("row_position", "NU_INSCRICAO", _stack(pairs, "column_name", "reason").alias("a"))
    return long.select("row_position", "NU_INSCRICAO", "a.column_name", "a.reason").filter(
        F.col("reason").isin(REASONS))


def write_score_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Write the score quarantine table and return it as read back."""
    out = scratch_dir(spark, "score_quarantine")
    score_quarantine(spark, base).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Type, nulls, distinct non-null values and sentinel cells of every column.

    Cells are stacked as text (NaN prints as one value, and adding 0 makes a
    negative zero equal to zero) and counted per distinct (column, value) with
    partial aggregation, then summed per column.
    """
    df = registrations(spark, base)
    fields = df.schema.fields
    pairs = [(f.name, (F.col(f"`{f.name}`") + F.lit(0.0) if isinstance(f.dataType, T.DoubleType)
                       else F.col(f"`{f.name}`")).cast("string")) for f in fields]
    long = df.select(_stack(pairs, "column_name", "v").alias("a")).select("a.column_name", "a.v")
    per_value = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    text_cols = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    prof = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("v").alias("distinct_count"),
        F.coalesce(F.sum(F.when(F.col("column_name").isin(text_cols) & F.col("v").isin(presets.SENTINELS),
                                F.col("n"))), F.lit(0)).cast("bigint").alias("sentinel_count"),
    )
    types = spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in fields],
                                  "column_name string, data_type string")
    return prof.join(F.broadcast(types), "column_name").select(
        "column_name", "data_type", "null_count", "distinct_count", "sentinel_count")


# ---------------------------------------------------------------- duplicates

def registration_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Registration numbers delivered more than once: copies and distinct versions."""
    return duplicate_versions(registrations(spark, base), "NU_INSCRICAO")


def dedupe_registrations(spark: SparkSession, base: str) -> DataFrame:
    """The last delivered row of every registration, written and read back."""
    df = with_file_position(registrations(spark, base), "_pos")
    last = dedupe_last(df, "NU_INSCRICAO", "_pos").drop("_pos")
    out = scratch_dir(spark, "registrations_dedup")
    last.write.mode("overwrite").parquet(out)
    return project(spark.read.parquet(out), REPORT_COLUMNS)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over views of the given tables; tests compare with it.

MUNICIPALITY_CODE_CHECK_SQL = """
SELECT r.CO_MUNICIPIO_ESC, count(*) AS rows, bool_or(m.CO_MUNICIPIO IS NOT NULL) AS in_reference,
       substr(CASE WHEN length(CAST(r.CO_MUNICIPIO_ESC AS VARCHAR)) >= 7 THEN CAST(r.CO_MUNICIPIO_ESC AS VARCHAR)
                   ELSE lpad(CAST(r.CO_MUNICIPIO_ESC AS VARCHAR), 7, '0') END, 1, 2) AS state_part
FROM registrations r LEFT JOIN municipalities m ON r.CO_MUNICIPIO_ESC = m.CO_MUNICIPIO
WHERE r.CO_MUNICIPIO_ESC IS NOT NULL GROUP BY r.CO_MUNICIPIO_ESC"""

MUNICIPALITY_ENRICHMENT_SQL = """
SELECT r.NU_INSCRICAO, r.CO_MUNICIPIO_ESC, m.NO_MUNICIPIO, m.SG_UF, r.NO_MUNICIPIO_ESC = m.NO_MUNICIPIO AS name_matches
FROM registrations r LEFT JOIN municipalities m ON r.CO_MUNICIPIO_ESC = m.CO_MUNICIPIO"""

DICTIONARY_CONFLICTS_SQL = """
SELECT variable, trim(code, ' ') AS code, list_sort(list_distinct(list(label))) AS labels, count(*) AS entries
FROM codebook_entries GROUP BY variable, trim(code, ' ')
HAVING count(DISTINCT label) >= 2"""

APPROX_DISTINCT_EXACT_SQL = """
SELECT CO_MUNICIPIO_ESC, count(DISTINCT NU_INSCRICAO) AS registrations
FROM registrations WHERE CO_MUNICIPIO_ESC IS NOT NULL GROUP BY 1"""
