"""Named jobs over the corpus tables, each taking ``(spark, base)``.

They run the operators of this package on whole tables with production
parameters and reduce the results to columns that can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import (
    byte_pairs, chat, filter_audit, language_model, line_dedup, mixing, near_duplicates, packing, quality_classifier,
    quality_rules, secrets, vector_search)
from lakeforge.plans.common import materialize
from lakeforge.sources.tables import read_table

MIX_SEED = 29
N_GRADES = 3


def quality_rules_report(spark: SparkSession, base: str) -> DataFrame:
    """Text facts and the verdict of the quality rules for every document.

    ``base_failed`` marks texts of under ten words or with over a fifth of their
    words in repeated runs; ``kept`` also needs the verdict of all other rules.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (quality_rules.judge(read_table(spark, base, "documents"))
            .select("doc_id", *quality_rules.FACTS, failed.alias("base_failed"),
                    (~failed & F.col("rejected_by").isNull()).alias("kept")))


def secret_scan_report(spark: SparkSession, base: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    basic = of(*secrets.BASE_KINDS)
    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in secrets.BASE_KINDS]
    return (secrets.scan(read_table(spark, base, "documents"))
            .select("doc_id", *counts, F.sha2(listed(basic).cast("binary"), 256).alias("base_sha256"),
                    listed(F.col("spans")).alias("spans")))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of the size of the corpus takes of every document."""
    docs = read_table(spark, base, "documents")
    measured = materialize(spark, docs.select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size"),
        mixing.shuffle_key(F.col("doc_id"), F.col("text"), MIX_SEED).alias("key")), "mix-sizes")
    plan, size = F.col(mixing.PLAN), F.col("size")
    taken = plan["repeats"] * size + mixing.taken_in_part(size, F.col("key"))
    return (mixing.with_plan(measured, mixing.plan_mix(measured))
            .select("doc_id", "size", plan["source_size"].alias("source_size"), plan["target"].alias("target"),
                    taken.alias("taken"), "source"))


def grades(labels: DataFrame) -> DataFrame:
    """Labels as grades: 0 toxic, 1 of low quality, 2 good; null where a label is missing."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    return labels.select("doc_id", grade.alias("grade"))


def graded_quality(spark: SparkSession, base: str) -> DataFrame:
    """Expected grade of every document, and whether it is more likely good than not."""
    docs = read_table(spark, base, "documents")
    model = quality_classifier.train(docs, grades(read_table(spark, base, "labels")), N_GRADES)
    return (quality_classifier.rate(docs, model, wanted=N_GRADES - 1)
            .withColumn("kept", F.col("p_wanted") >= 0.5))


def rank_file(tokenizer_dir: str | None = None) -> str:
    """The ranks of the byte-level vocabulary; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_round_trip(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and checksum of every document's token ids, and of the text decoded from them."""
    docs, ranks = read_table(spark, base, "documents").select("doc_id", "text"), rank_file(tokenizer_dir)
    return byte_pairs.decode(byte_pairs.encode(docs, ranks, packed=True), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def text_likelihood(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Log-probability of every document by word counts and by the language model.

    Both learn from the documents whose id has a checksum that is not 1 modulo 5.
    """
    docs = read_table(spark, base, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    return language_model.score_documents(docs, held_out, rank_file(tokenizer_dir))


def packed_tokens(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of all documents in rows of fixed length; see ``packing``."""
    return packing.pack_documents(read_table(spark, base, "documents"), rank_file(tokenizer_dir))


def formatted_chats(spark: SparkSession, base: str) -> DataFrame:
    """All conversations with repaired roles, rendered for training."""
    return chat.format_chats(read_table(spark, base, "conversations"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Size of every document's shingle set and the smallest id among its near duplicates."""
    return near_duplicates.group_documents(read_table(spark, base, "documents"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others.

    Components are taken in steps of 1/256, so scores are exact integers.
    """
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    rows = read_table(spark, base, "embeddings").filter(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return vector_search.nearest(rows, F.col("vec_id") % 50 == 0, k=5)


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that ten or more documents share: line counts and a checksum."""
    docs = read_table(spark, base, "documents")
    lines, kept = line_dedup.split_lines(F.col("text")), line_dedup.kept_lines(F.col("text"), F.col("keep"))
    n_lines = F.size(lines).cast("long")
    return (line_dedup.with_bitmaps(docs, line_dedup.drop_bitmaps(docs, min_docs=10))
            .select("doc_id", n_lines.alias("n_lines"), kept.alias("kept"))
            .select("doc_id", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
                    F.sha2(F.array_join("kept", "\n").cast("binary"), 256).alias("kept_sha256")))


def filter_order_audit(spark: SparkSession, base: str) -> DataFrame:
    """What five text filters remove from every source, step by step, in each order in which they could run."""
    failures = filter_audit.text_failures(F.col("text"))
    counts = filter_audit.count_failures(read_table(spark, base, "documents"), read_table(spark, base, "labels"), failures)
    return filter_audit.audit_orders(counts, "".join(failures) + "E")
