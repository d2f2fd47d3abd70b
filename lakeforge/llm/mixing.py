"""Mixing sources to target weights.

The mix is as large as a given share of the corpus. Every source gets words in
proportion to its weight, but none is repeated more than ``max_epochs`` times:
what a source cannot take is dealt out again to the others by weight, until no
source is above its limit. A source then contributes whole repetitions of all
its documents and, for the rest, one more repetition of the documents that come
first in a seeded random order. The last of these is taken in part, so a
source's words meet its target to the word.

Every step is a DataFrame expression. Only sums per source and bucket of the
random order are shuffled, never texts, so a source that holds most rows costs
no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeforge.plans.common import materialize

WORD = r"[^\x20\x09-\x0D]+"
SPACED_WORD = r"[\x20\x09-\x0D]*" + WORD
BUCKET_BITS = 10
PLAN = "_mix_plan"


def word_count(text: Column) -> Column:
    """Words of a text as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def shuffle_key(doc_id: Column, text: Column, seed: int) -> Column:
    """Place of a document in the random order; equal only for repeated rows."""
    return F.xxhash64(F.lit(seed), doc_id, text)


def cyclic_weights(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give sources, sorted by name with null last, the weights in turn.

    ``sizes`` has one row per source, which is all that the window sorts.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))


def water_fill(sizes: DataFrame, share: float = 1.0, max_epochs: int = 3) -> DataFrame:
    """Add ``target`` to a table of ``source``, ``source_size`` and ``weight``.

    Sources are sorted by how soon they fill up. If all before a source are
    full, the rest is spread at a level of ``(total - full) / remaining weight``
    words per unit of weight. That level rises while sources fill up and falls
    afterwards, so the highest is the final one.
    """
    limit, everything = F.col("source_size") * max_epochs, Window.partitionBy()
    usable = (F.col("source_size") > 0) & (F.col("weight") > 0)
    by_fill = Window.orderBy(F.when(usable, limit / F.col("weight")).asc_nulls_last(), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum(limit).over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.when(usable, F.col("weight"))).over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    level = F.when(usable, (F.sum("source_size").over(everything) * share - full) / rest)
    target = F.least(limit, F.col("weight") * F.col("level"))
    return (sizes.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.greatest(F.coalesce(target, F.lit(0.0)), F.lit(0.0))).drop("level"))


def plan_mix(measured: DataFrame, share: float = 1.0, max_epochs: int = 3,
             weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """One row per source: its size, target and where its last repetition ends.

    ``measured`` has ``source``, ``size`` and ``key`` (see ``shuffle_key``) of
    every document. A source is taken ``repeats`` times in whole, then once more
    for documents with a key below ``cut``; documents at ``cut`` give ``part`` words.
    """
    bucket = F.shiftright("key", 64 - BUCKET_BITS)
    buckets = measured.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("bucket_size"))
    sizes = buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    wanted = F.least(F.round("target").cast("long"), F.col("source_size") * max_epochs)
    repeats = F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0).cast("long")
    spark = measured.sparkSession
    plan = materialize(spark, water_fill(cyclic_weights(sizes, weights), share, max_epochs)
                       .withColumn("repeats", repeats)
                       .withColumn("extra", wanted - F.col("repeats") * F.col("source_size")), "mix-targets")

    def crossing(rows: DataFrame, size: str, window) -> DataFrame:
        """The row of each source in which the running sum passes ``extra``."""
        before = F.coalesce(F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        return (rows.withColumn("before", before)
                .filter((F.col("before") <= F.col("extra")) & (F.col("extra") < F.col("before") + F.col(size))))

    p, b, m = plan.alias("p"), buckets.alias("b"), measured.alias("m")
    same = F.col("p.source").eqNullSafe(F.col("b.source"))
    last = materialize(spark, crossing(b.join(p, same).select("b.*", "p.extra"), "bucket_size",
                                       Window.partitionBy("source").orderBy("bucket"))
                       .select("source", "bucket", (F.col("extra") - F.col("before")).alias("extra")), "mix-buckets").alias("l")
    inside = (m.join(last, F.col("m.source").eqNullSafe(F.col("l.source"))
                     & (F.shiftright("m.key", 64 - BUCKET_BITS) == F.col("l.bucket")))
              .groupBy("m.source", "m.key", "l.extra").agg(F.sum("m.size").alias("key_size"), F.count("*").alias("n")))
    cuts = (crossing(inside, "key_size", Window.partitionBy("source").orderBy("key"))
            .select("source", F.col("key").alias("cut"),
                    F.floor((F.col("extra") - F.col("before")) / F.col("n")).alias("part")).alias("c"))
    return (p.join(cuts, F.col("p.source").eqNullSafe(F.col("c.source")), "left")
            .select("p.source", "source_size", "target", "repeats", "cut", F.coalesce("part", F.lit(0)).alias("part")))


def with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the row of ``plan_mix`` for every row's ``source`` as one struct, named PLAN.

    The plan is written first. Spark then knows its size, and leaves the rows where they
    are as long as it is small.
    """
    written = materialize(rows.sparkSession, plan, "mix-plan").select(F.struct("*").alias(PLAN))
    return rows.join(written, F.col("source").eqNullSafe(F.col(PLAN)["source"]))


def taken_in_part(size: Column, key: Column) -> Column:
    """Words of a document in its source's last repetition, with the column PLAN at hand."""
    cut, part = F.col(PLAN)["cut"], F.col(PLAN)["part"]
    return F.when(key < cut, size).when(key == cut, part).otherwise(0).cast("long")


def mix_documents(docs: DataFrame, measured: DataFrame, seed: int, **options) -> DataFrame:
    """The documents of the mix, as often as they are taken, with the columns of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns may have any name but PLAN. A
    document taken in part keeps its first words, with line breaks and blanks as they were;
    ``n_chars``, if there, follows. A source of no words gives nothing.
    """
    cut, part, repeats = (F.col(PLAN)[name] for name in ("cut", "part", "repeats"))
    size, key = word_count(F.col("text")), shuffle_key(F.col("doc_id"), F.col("text"), seed)
    words = F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0))
    some = F.when(key < cut, F.col("text")).when((key == cut) & (part > 0), F.array_join(F.slice(words, 1, part.cast("int")), ""))
    whole = F.array_repeat(F.col("text"), repeats.cast("int"))
    copies = F.concat(whole, F.when(some.isNotNull(), F.array(some)).otherwise(F.array().cast("array<string>")))
    rows = (with_plan(docs, plan_mix(measured, **options)).filter(size > 0)
            .select(*[F.col(f"`{c}`") for c in docs.columns if c != "text"], F.explode(copies).alias("text")))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*[f"`{c}`" for c in docs.columns])
