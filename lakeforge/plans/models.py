"""Models over the cleaned registrations, built with Spark ML pipelines.

Features are the candidate profile, school and questionnaire answers only
(never scores, attendance, booklets or answers). Categorical answers are
indexed (unseen or null values get their own index) and one-hot encoded; the
estimators train distributed over the whole training split. Training rows are
registrations whose number is not a multiple of 5; the rest is the holdout.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge import presets
from lakeforge.operators import cleaning as ops
from lakeforge.sources.tables import registrations

PROFILE = ["TP_FAIXA_ETARIA", "TP_SEXO", "TP_ESTADO_CIVIL", "TP_COR_RACA", "TP_NACIONALIDADE",
           "TP_ST_CONCLUSAO", "TP_ANO_CONCLUIU", "TP_ESCOLA", "TP_ENSINO", "IN_TREINEIRO",
           "TP_DEPENDENCIA_ADM_ESC", "TP_LOCALIZACAO_ESC", "SG_UF_ESC"]
FEATURES = PROFILE + presets.QUESTIONNAIRE


def _is_holdout(key: str = "NU_INSCRICAO") -> F.Column:
    return (F.col(key) % 5) == 0


def _categorical_pipeline(cols: list[str], extra_numeric: list[str] = ()) -> list:
    idx = [f"{c}__i" for c in cols]
    vec = [f"{c}__v" for c in cols]
    return [
        StringIndexer(inputCols=cols, outputCols=idx, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
        VectorAssembler(inputCols=vec + list(extra_numeric), outputCol="features", handleInvalid="keep"),
    ]


def _as_text(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in cols})


def math_score_regression(spark: SparkSession, base: str) -> DataFrame:
    """Linear regression of the clipped math score on one-hot profile and
    questionnaire answers; one prediction per labelled holdout row."""
    raw = registrations(spark, base)
    feats = [c for c in FEATURES if c in raw.columns]
    # The label is the cleaned (coerced and clipped) math score; features stay raw codes.
    df = ops.clip_scores(raw.select("NU_INSCRICAO", "NU_NOTA_MT", *feats))
    df = _as_text(df, feats).filter(F.col("NU_NOTA_MT").isNotNull())
    stages = _categorical_pipeline(feats) + [
        LinearRegression(featuresCol="features", labelCol="NU_NOTA_MT", regParam=0.01, elasticNetParam=0.0)]
    model = Pipeline(stages=stages).fit(df.filter(~_is_holdout()))
    scored = model.transform(df.filter(_is_holdout()))
    return scored.select("NU_INSCRICAO", "NU_NOTA_MT", F.col("prediction").cast("double").alias("prediction"))


def absence_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Logistic regression of first-day absence on profile and questionnaire
    answers; the probability of absence for every labelled holdout row."""
    raw = registrations(spark, base)
    feats = [c for c in FEATURES if c in raw.columns]
    df = raw.filter(F.col("TP_PRESENCA_CH").isin(0, 1, 2)).select(
        "NU_INSCRICAO", (F.col("TP_PRESENCA_CH") == 0).alias("absent"), *feats)
    df = _as_text(df, feats).withColumn("label", F.col("absent").cast("double"))
    stages = _categorical_pipeline(feats) + [
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)]
    model = Pipeline(stages=stages).fit(df.filter(~_is_holdout()))
    scored = model.transform(df.filter(_is_holdout()))
    return scored.select("NU_INSCRICAO", "absent",
                         vector_to_array("probability")[1].cast("double").alias("probability"))


def questionnaire_profile_clusters(spark: SparkSession, base: str, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means socioeconomic profiles from income (in thousands) and the nine
    asset flags; one row per registration row with its cluster and features."""
    df = ops.economic_capital(registrations(spark, base)).filter(F.col(presets.INCOME_COLUMN).isNotNull())
    flags = [a + presets.FLAG_SUFFIX for a in presets.SCORED_ASSETS]
    df = df.select("NU_INSCRICAO", (F.col(presets.INCOME_COLUMN) / 1000.0).alias("income_thousands"), *flags)
    vec = VectorAssembler(inputCols=["income_thousands"] + flags, outputCol="features")
    model = Pipeline(stages=[vec, KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")]).fit(df)
    return model.transform(df).select("NU_INSCRICAO", F.col("cluster").cast("bigint"), "income_thousands",
                                      *[F.col(f).cast("bigint") for f in flags])
