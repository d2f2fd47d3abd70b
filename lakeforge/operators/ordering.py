"""Order-dependent operators that stay distributed.

File order, running ordinals and running maxima are usually written as one
window over the whole table, which sends every row to a single task. Here each
is split in two levels instead: a small per-split / per-bucket summary whose
prefix sums (or maxima) are computed over the summary, then joined back so every
row gets its exact global value. No task ever holds more than one split or one
bucket of rows, so a single huge file or key does not concentrate work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.sources.scratch import materialize


def _join_summary(df: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    return df.join(materialize(df.sparkSession, summary, "order-summary"), keys, "inner")


def with_file_position(df: DataFrame, name: str = "row_position") -> DataFrame:
    """Add the 1-based position of each row in file order for a Parquet scan.

    Files are taken in path order and rows in their stored order
    (``_metadata.row_index``). Per-file row counts give each file's offset.
    ``df`` must be a direct Parquet scan (before any projection that drops the
    hidden metadata column).
    """
    tagged = df.select("*", F.col("_metadata.file_path").alias("_fp"),
                       F.col("_metadata.row_index").alias("_ri"))
    per_file = tagged.groupBy("_fp").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_file.select(
        "_fp", (F.sum("_n").over(Window.orderBy("_fp").rowsBetween(Window.unboundedPreceding, -1))
                ).alias("_off"))
    out = _join_summary(tagged, offsets, ["_fp"])
    pos = (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_ri") + 1).cast("bigint")
    return out.withColumn(name, pos).drop("_fp", "_ri", "_off")


def with_line_numbers(lines: DataFrame, path_col: str, block_col: str, seq_col: str,
                      name: str = "line_no") -> DataFrame:
    """Number the physical lines of each file, 1-based, from a text scan.

    ``block_col`` is the split's byte offset in the file and ``seq_col`` a
    monotonically increasing id taken right after the scan (increasing in read
    order inside a split). Lines per split are counted, offsets of earlier splits
    of the same file are summed over the split summary, and each line gets
    offset + rank inside its split.
    """
    per_split = lines.groupBy(path_col, block_col).agg(
        F.count(F.lit(1)).alias("_n"), F.min(seq_col).alias("_first"))
    w = Window.partitionBy(path_col).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select(path_col, block_col, "_first",
                               F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    out = _join_summary(lines, offsets, [path_col, block_col])
    return out.withColumn(name, (F.col("_off") + F.col(seq_col) - F.col("_first") + 1).cast("bigint")) \
        .drop("_off", "_first")


def ordinal_within(df: DataFrame, group_cols: Sequence[str], order_col: str, name: str,
                   bucket_width: int = 100_000) -> DataFrame:
    """Dense 1-based ordinal of rows within each group, ordered by ``order_col``.

    ``order_col`` must be an integer that is unique within the group (such as a
    line number). Rows are bucketed by ``order_col div bucket_width``; each bucket
    is ranked on its own and shifted by the row count of the group's earlier
    buckets, computed on the small per-bucket summary.
    """
    g = list(group_cols)
    b = F.floor(F.col(order_col) / bucket_width).alias("_bucket")
    with_b = df.select("*", b)
    per_bucket = with_b.groupBy(*g, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*g, "_bucket", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    ranked = with_b.withColumn("_rank_in_bucket", F.row_number().over(
        Window.partitionBy(*g, "_bucket").orderBy(order_col)))
    out = _join_summary(ranked, offsets, g + ["_bucket"])
    return out.withColumn(name, (F.col("_off") + F.col("_rank_in_bucket")).cast("bigint")).drop("_bucket", "_off", "_rank_in_bucket")


def running_max_before(df: DataFrame, order_col: str, value_col: str, name: str,
                       bucket_width: int = 100_000) -> DataFrame:
    """Add the maximum of ``value_col`` over all rows with a smaller ``order_col``.

    ``order_col`` must be a unique integer. Rows are bucketed by ``order_col div
    bucket_width``, so a bucket follows from the row itself and holds at most that
    many rows. Maxima of earlier buckets come from the small per-bucket summary; a
    window inside each bucket does the rest. The first row gets null.
    """
    with_b = df.withColumn("_bucket", F.floor(F.col(order_col) / bucket_width))
    per_bucket = with_b.groupBy("_bucket").agg(F.max(value_col).alias("_bmax"))
    prior = per_bucket.select("_bucket", F.max("_bmax").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"))
    inner = F.max(value_col).over(Window.partitionBy("_bucket").orderBy(order_col)
                                  .rowsBetween(Window.unboundedPreceding, -1))
    out = _join_summary(with_b.withColumn("_inner", inner), prior, ["_bucket"])
    best: Column = F.greatest(F.col("_prior"), F.col("_inner"))
    return out.withColumn(name, best).drop("_bucket", "_prior", "_inner")


def with_previous(df: DataFrame, key: str, order_col: str, name: str, bucket_width: int = 100_000) -> DataFrame:
    """Add the next smaller ``order_col`` among the rows with the same ``key``; null for the first.

    ``order_col`` must be a non-negative integer, unique within the key. A window looks back
    inside buckets of ``order_col``; only a bucket's first row of a key looks further, in
    a summary with one row per key and bucket. Rows with a null key are left out.
    """
    with_b = df.filter(F.col(key).isNotNull()).withColumn("_bucket", F.floor(F.col(order_col) / bucket_width))
    last = with_b.groupBy(key, "_bucket").agg(F.max(order_col).alias("_last"))
    before = last.select(key, "_bucket", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")).alias("_before"))
    inside = F.lag(order_col).over(Window.partitionBy(key, "_bucket").orderBy(order_col))
    out = _join_summary(with_b.withColumn("_inside", inside), before, [key, "_bucket"])
    return out.withColumn(name, F.coalesce("_inside", "_before")).drop("_bucket", "_inside", "_before")
