"""Row-level queries over the registrations table: each cleaning operator on its
own, the full silver chain and the two silver column groups.

Every query takes ``(spark, base)`` where ``base`` is the folder holding the
lake's Parquet tables, and returns a lazy DataFrame with one row per input row.
None of them shuffles: each is a single scan + projection stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge import presets
from lakeforge.functions import columns as C
from lakeforge.operators import cleaning as ops
from lakeforge.plans.common import (ASSET_TABLE_COLUMNS, FACT_COLUMNS, REPORT_COLUMNS,
                                    SCORE_COLUMNS, SILVER_COLUMNS, project)
from lakeforge.sources.tables import registrations


def cleaned(spark: SparkSession, base: str, order: str = "intended") -> DataFrame:
    """Registrations after the full silver chain (all columns)."""
    return ops.silver_transform(registrations(spark, base), order=order)


def silver_transform(spark: SparkSession, base: str) -> DataFrame:
    """Drop, decode, split, clip, null sentinels and derive the economic-capital index."""
    return project(cleaned(spark, base), SILVER_COLUMNS)


def silver_transform_reference_order(spark: SparkSession, base: str) -> DataFrame:
    """The same chain in the historical step order, where the index comes out null."""
    return project(cleaned(spark, base, order="reference"), SILVER_COLUMNS)


def fato_principal_table(spark: SparkSession, base: str) -> DataFrame:
    """The silver fact table: 41 columns of the cleaned registrations."""
    return ops.column_group(cleaned(spark, base), "fato_principal")


def itens_patrimonio_table(spark: SparkSession, base: str) -> DataFrame:
    """The silver household-assets table: registration number and Q010-Q024."""
    return ops.column_group(cleaned(spark, base), "itens_patrimonio")


def fact_asset_join(spark: SparkSession, base: str) -> DataFrame:
    """Inner join of the two silver tables on registration number.

    A registration with j fact rows and k asset rows yields j x k rows. Both
    sides shuffle on the key; AQE's skew-join split handles a hot key.
    """
    fact = fato_principal_table(spark, base)
    assets = itens_patrimonio_table(spark, base)
    joined = fact.join(assets, on="NU_INSCRICAO", how="inner")
    return project(joined, FACT_COLUMNS + ASSET_TABLE_COLUMNS[1:])


def parquet_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every stored row, values and types unchanged."""
    return project(registrations(spark, base), REPORT_COLUMNS)


def drop_columns(spark: SparkSession, base: str) -> DataFrame:
    """Registrations without the answer-sheet and answer-key columns."""
    out = ops.drop_columns(registrations(spark, base), presets.DROPPED_COLUMNS)
    return project(out, [c for c in REPORT_COLUMNS if c in out.columns])


def select_existing(spark: SparkSession, base: str) -> DataFrame:
    """The fact-table column list applied to raw rows; absent names are skipped."""
    return ops.select_existing(registrations(spark, base), FACT_COLUMNS)


def decode_column(spark: SparkSession, base: str) -> DataFrame:
    """TP_SEXO raw value next to its label."""
    df = registrations(spark, base)
    return df.select(
        "NU_INSCRICAO",
        F.col("TP_SEXO").alias("TP_SEXO_RAW"),
        C.decode(F.col("TP_SEXO"), presets.CODEBOOK["TP_SEXO"], presets.DEFAULT_LABEL).alias("TP_SEXO"),
    )


def decode_codebook(spark: SparkSession, base: str) -> DataFrame:
    """All 22 preset codebook columns decoded, other columns unchanged."""
    return project(ops.decode_codebook(registrations(spark, base)), REPORT_COLUMNS)


def income_band_value(spark: SparkSession, base: str) -> DataFrame:
    """Income band letter and its representative amount."""
    df = ops.add_income(registrations(spark, base))
    return df.select("NU_INSCRICAO", "Q006", presets.INCOME_COLUMN)


def asset_membership_flags(spark: SparkSession, base: str) -> DataFrame:
    """The nine 0/1 ownership flags of the scored assets."""
    df = ops.add_membership_flags(registrations(spark, base))
    return df.select("NU_INSCRICAO", *[a + presets.FLAG_SUFFIX for a in presets.SCORED_ASSETS])


def asset_row_sum(spark: SparkSession, base: str) -> DataFrame:
    """Number of scored assets owned, summed across the row."""
    df = ops.add_membership_flags(registrations(spark, base))
    flags = [a + presets.FLAG_SUFFIX for a in presets.SCORED_ASSETS]
    return df.select("NU_INSCRICAO", C.row_sum(flags).cast("bigint").alias("ASSET_COUNT"))


def economic_capital_index(spark: SparkSession, base: str) -> DataFrame:
    """Income value and economic-capital index on the raw answers."""
    df = ops.economic_capital(registrations(spark, base))
    return df.select("NU_INSCRICAO", presets.INCOME_COLUMN, presets.INDEX_COLUMN)


def zero_pad_place_code(spark: SparkSession, base: str) -> DataFrame:
    """The school municipality code as zero-padded seven-character text."""
    df = registrations(spark, base)
    t = df.schema[presets.PLACE_CODE_COLUMN].dataType
    return df.select("NU_INSCRICAO", presets.PLACE_CODE_COLUMN,
                     C.zero_pad(F.col(presets.PLACE_CODE_COLUMN), presets.PLACE_CODE_WIDTH, t).alias("PLACE_CODE"))


def split_place_code(spark: SparkSession, base: str) -> DataFrame:
    """State part and four-digit municipality part of the place code."""
    df = ops.split_place_code(registrations(spark, base))
    return df.select("NU_INSCRICAO", presets.STATE_PART_COLUMN, presets.PLACE_CODE_COLUMN)


def coerce_essay_score(spark: SparkSession, base: str) -> DataFrame:
    """The essay total as delivered text and as a number (no clamping)."""
    df = registrations(spark, base)
    t = df.schema["NU_NOTA_REDACAO"].dataType
    return df.select("NU_INSCRICAO", F.col("NU_NOTA_REDACAO").alias("NU_NOTA_REDACAO_RAW"),
                     C.coerce_numeric(F.col("NU_NOTA_REDACAO"), t).alias("NU_NOTA_REDACAO"))


def clip_scores(spark: SparkSession, base: str) -> DataFrame:
    """All ten score columns coerced and clamped to [0, 1000]."""
    df = ops.clip_scores(registrations(spark, base))
    return project(df, ["NU_INSCRICAO"] + SCORE_COLUMNS)


def nullify_sentinels(spark: SparkSession, base: str) -> DataFrame:
    """'*' and '.' cells turned into nulls in every text column."""
    return project(ops.nullify_sentinels(registrations(spark, base)), REPORT_COLUMNS)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over a view named ``registrations``, written independently of the
# Spark expressions above; tests compare each query with it.

_SQL_NUMBER = r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))"


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _sql_coerce(c: str, numeric: bool) -> str:
    if numeric:
        return f"(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END)"
    return (f"(CASE WHEN regexp_full_match(trim({c}), '{_SQL_NUMBER}') "
            f"AND NOT isnan(TRY_CAST(trim({c}) AS DOUBLE)) THEN TRY_CAST(trim({c}) AS DOUBLE) END)")


def _sql_clip(c: str, numeric: bool) -> str:
    x = _sql_coerce(c, numeric)
    return f"(CASE WHEN {x} IS NULL THEN NULL WHEN {x} < 0 THEN 0.0 WHEN {x} > 1000 THEN 1000.0 ELSE {x} END)"


def _sql_decode(c: str, mapping: dict) -> str:
    numeric = all(isinstance(k, int) for k in mapping)
    whens = " ".join(f"WHEN {c} = {k if numeric else _sql_text(k)} THEN {_sql_text(v)}" for k, v in mapping.items())
    return f"(CASE {whens} ELSE {_sql_text(presets.DEFAULT_LABEL)} END)"


def _sql_pad(c: str) -> str:
    s = f"CAST({c} AS VARCHAR)"
    return (f"(CASE WHEN {c} IS NULL THEN NULL WHEN length({s}) >= 7 THEN {s} "
            f"WHEN {c} < 0 THEN '-' || lpad(substr({s}, 2), 6, '0') ELSE lpad({s}, 7, '0') END)")


def _sql_income(c: str) -> str:
    whens = " ".join(f"WHEN {c} = '{k}' THEN {v}" for k, v in presets.INCOME_BY_BAND.items())
    return f"(CASE {whens} END)"


def _sql_flag(c: str) -> str:
    return f"(CASE WHEN {c} IN ('B', 'C', 'D', 'E') THEN 1 ELSE 0 END)"


_RAW_TEXT = {"TP_SEXO", "NO_MUNICIPIO_ESC", "SG_UF_ESC", "NU_NOTA_REDACAO", "TX_RESPOSTAS_LC"} | \
    {q for q in presets.QUESTIONNAIRE if q != "Q005"}


def _sql_nullify(c: str) -> str:
    return f"(CASE WHEN {c} IN ('*', '.') THEN NULL ELSE {c} END)"


def _cleaned_sql(order: str = "intended") -> str:
    exprs = []
    for c in SILVER_COLUMNS:
        if c in presets.CODEBOOK:
            e = _sql_decode(c, presets.CODEBOOK[c])
        elif c == presets.PLACE_CODE_COLUMN:
            e = f"substr({_sql_pad(c)}, 3, 4)"
        elif c == presets.STATE_PART_COLUMN:
            e = f"substr({_sql_pad(presets.PLACE_CODE_COLUMN)}, 1, 2)"
        elif c.startswith(presets.SCORE_PREFIX):
            e = _sql_clip(c, c != "NU_NOTA_REDACAO")
        elif c == presets.INCOME_COLUMN:
            e = _sql_income("Q006") if order == "intended" else "CAST(NULL AS BIGINT)"
        elif c.endswith(presets.FLAG_SUFFIX):
            e = _sql_flag(c[: -len(presets.FLAG_SUFFIX)])
        elif c == presets.INDEX_COLUMN:
            flags = " + ".join(_sql_flag(a) for a in presets.SCORED_ASSETS)
            income = _sql_income("Q006") if order == "intended" else "NULL"
            e = f"(CAST({flags} AS DOUBLE) + CAST({income} AS DOUBLE) / 1000.0)"
        elif c in _RAW_TEXT:
            e = _sql_nullify(c)
        else:
            e = c
        exprs.append(f"{e} AS {c}")
    return "SELECT " + ",\n       ".join(exprs) + "\nFROM registrations"


SILVER_TRANSFORM_SQL = _cleaned_sql("intended")
SILVER_TRANSFORM_REFERENCE_ORDER_SQL = _cleaned_sql("reference")
FATO_PRINCIPAL_SQL = f"SELECT {', '.join(FACT_COLUMNS)} FROM ({SILVER_TRANSFORM_SQL})"
ITENS_PATRIMONIO_SQL = ("SELECT NU_INSCRICAO, " + ", ".join(_sql_nullify(q) + f" AS {q}" for q in presets.ASSET_QUESTIONS)
                        + " FROM registrations")
DECODE_COLUMN_SQL = ("SELECT NU_INSCRICAO, TP_SEXO AS TP_SEXO_RAW, "
                     f"{_sql_decode('TP_SEXO', presets.CODEBOOK['TP_SEXO'])} AS TP_SEXO FROM registrations")
INCOME_BAND_VALUE_SQL = f"SELECT NU_INSCRICAO, Q006, {_sql_income('Q006')} AS RENDA_FAMILIAR FROM registrations"
ASSET_MEMBERSHIP_FLAGS_SQL = ("SELECT NU_INSCRICAO, " + ", ".join(f"{_sql_flag(a)} AS {a}_SCORE" for a in presets.SCORED_ASSETS)
                              + " FROM registrations")
ASSET_ROW_SUM_SQL = ("SELECT NU_INSCRICAO, " + " + ".join(_sql_flag(a) for a in presets.SCORED_ASSETS)
                     + " AS ASSET_COUNT FROM registrations")
ECONOMIC_CAPITAL_INDEX_SQL = ("SELECT NU_INSCRICAO, RENDA_FAMILIAR, CAPITAL_ECONOMICO FROM ("
                              + SILVER_TRANSFORM_SQL + ")")
ZERO_PAD_PLACE_CODE_SQL = f"SELECT NU_INSCRICAO, CO_MUNICIPIO_ESC, {_sql_pad('CO_MUNICIPIO_ESC')} AS PLACE_CODE FROM registrations"
SPLIT_PLACE_CODE_SQL = "SELECT NU_INSCRICAO, CO_UF_ESC, CO_MUNICIPIO_ESC FROM (" + SILVER_TRANSFORM_SQL + ")"
COERCE_ESSAY_SCORE_SQL = ("SELECT NU_INSCRICAO, NU_NOTA_REDACAO AS NU_NOTA_REDACAO_RAW, "
                          f"{_sql_coerce('NU_NOTA_REDACAO', False)} AS NU_NOTA_REDACAO FROM registrations")
CLIP_SCORES_SQL = ("SELECT NU_INSCRICAO, " + ", ".join(f"{_sql_clip(c, c != 'NU_NOTA_REDACAO')} AS {c}" for c in SCORE_COLUMNS)
                   + " FROM registrations")
