"""From raw documents to token ids: the stages of the corpus pipeline.

Every stage takes ``(spark, docs, base)`` and returns a DataFrame, which is
written and read again as the next one's ``docs``. ``base`` holds the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import byte_pairs, mixing, near_duplicates, quality_classifier, queries, secrets
from lakeforge.plans.common import materialize
from lakeforge.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier finds more likely good than not."""
    labels = queries.grades(read_table(spark, base, "labels"))
    model = quality_classifier.train(docs, labels, queries.N_GRADES)
    return quality_classifier.select_good(docs, model, wanted=queries.N_GRADES - 1)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    return near_duplicates.keep_first(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    measured = materialize(spark, docs.select(
        "source", mixing.word_count(F.col("text")).alias("size"),
        mixing.shuffle_key(F.col("doc_id"), F.col("text"), queries.MIX_SEED).alias("key")), "mix-sizes")
    return mixing.mix_documents(docs, measured, seed=queries.MIX_SEED)


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document."""
    return byte_pairs.encode(docs.select("doc_id", "source", "text"), queries.rank_file()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``base``, writing the result of each but the last."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(spark, stage(spark, docs, base), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base)
