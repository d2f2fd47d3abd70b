"""What each quality filter removes, in every order in which the filters could run.

A document's outcome in all orders depends only on the set of filters that it fails, its
mask. Documents are counted by part and mask. Each mask stands for one wide integer with
a field for every step of every order, which is 1 where the step removes such a document.
The sum of these integers, times their counts, holds the removals of all steps. Fields
are as wide as the part's number of documents, so none runs over into the next.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.plans.common import materialize

WORD = r"[^\x20\x09-\x0D]+"
COUNTS = ("n", "n_good", "n_toxic")
SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
          "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> dict[str, Column]:
    """The failure conditions that a text alone decides, by filter name."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def count_failures(docs: DataFrame, labels: DataFrame, failures: Mapping[str, Column]) -> DataFrame:
    """Documents by ``part`` (the source; null counts as empty) and ``mask``.

    Bit ``i`` of the mask is set where the ``i``-th of ``failures`` holds, conditions on the
    column ``text`` that is never null. The bit after them marks texts that equal the text
    of another document with a smaller id; a null id comes after all others, and of rows
    with the same id and text, one is not marked. ``n_good`` and ``n_toxic`` count
    documents with a label ``quality`` or ``toxic`` of 1.
    """
    bits = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures.values())), F.lit(0))
    texts = (docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
             .select("doc_id", "part", bits.alias("mask"), F.unhex(F.md5("text")).alias("digest")))
    marks = labels.groupBy("doc_id").agg(*[
        F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    rows = materialize(docs.sparkSession, texts.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "filter-masks")

    def counted(some: DataFrame) -> DataFrame:
        return some.groupBy("part", "mask").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("n_good"), F.sum("toxic").alias("n_toxic"))

    first = counted(rows.groupBy("digest").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "part", "mask", "good", "toxic")).alias("f")).select("f.*"))
    copy = F.col("mask") + (1 << len(failures))
    minus = [(-F.col(c)).alias(c) for c in COUNTS]
    return (counted(rows).withColumn("mask", copy).unionByName(first)
            .unionByName(first.select("part", copy.alias("mask"), *minus))
            .groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in COUNTS]).filter("n > 0"))


@lru_cache(maxsize=8)
def removals(filters: str, width: int) -> list[int]:
    """The wide integer of every mask, with fields of ``width`` bits, order by order and step by step."""
    out = []
    for mask in range(1 << len(filters)):
        failed, wide = {f for i, f in enumerate(filters) if mask >> i & 1}, 0
        for k, order in enumerate(permutations(filters)):
            step = next((i for i, f in enumerate(order) if f in failed), None)
            if step is not None:
                wide |= 1 << width * (k * len(filters) + step)
        out.append(wide)
    return out


def _part_outcomes(rows: pa.Table, filters: str) -> pa.Table:
    """All steps of all orders for the masks of one part."""
    masks = rows.column("mask").to_pylist()
    counts = [rows.column(c).to_pylist() for c in COUNTS]
    total = sum(counts[0])
    width = total.bit_length()
    wide = removals(filters, width)
    everything, good, toxic = (sum(n * wide[m] for n, m in zip(c, masks)) for c in counts)
    fails = {f: sum(n for n, m in zip(counts[0], masks) if m >> i & 1) for i, f in enumerate(filters)}
    alone = {f: sum(n for n, m in zip(counts[0], masks) if m == 1 << i) for i, f in enumerate(filters)}
    found, shapley, field = [], dict.fromkeys(filters, 0), (1 << width) - 1
    for order in permutations(filters):
        kept = total
        for step, f in enumerate(order, 1):
            removed, good_lost, toxic_lost = everything & field, good & field, toxic & field
            everything, good, toxic = everything >> width, good >> width, toxic >> width
            kept -= removed
            shapley[f] += removed
            found.append((f, ("".join(order), step, kept, removed, fails[f] - removed, alone[f], good_lost, toxic_lost)))
    part = rows.column("part")[0].as_py()
    columns = zip(*[(part, *row, shapley[f]) for f, row in found])
    return pa.table([pa.array(c, pa.string() if i < 2 else pa.int32() if i == 2 else pa.int64()) for i, c in enumerate(columns)],
                    names=[c.split()[0] for c in SCHEMA.split(", ")])


def audit_orders(counts: DataFrame, filters: str) -> DataFrame:
    """Outcome of every step of every order of the filters, for every part.

    ``counts`` is the result of ``count_failures``; ``filters`` names the bits of its mask, one
    character each. A row has the documents that are ``kept`` after the step, those
    ``removed`` by it, those that fail its filter but were removed before (``redundant``),
    those that fail no other filter (``unique_fails``), good and toxic ones among the
    removed, and the filter's removals added up over all orders (``shapley``).
    """
    def outcomes(groups: Iterator[pa.RecordBatch] | pa.Table) -> pa.Table:
        return _part_outcomes(groups, filters)

    return counts.groupBy("part").applyInArrow(outcomes, SCHEMA)
