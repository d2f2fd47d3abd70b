"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.plans.common import materialize


def _stars(links: DataFrame, upwards: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest of them.

    ``links`` are pairs of ``high`` and ``low``, ``high`` being larger. Upwards,
    only larger neighbours are tied, to the smallest node around; downwards, a
    node and its smaller neighbours.
    """
    ends = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if upwards:
        ends = ends.union(links.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = ends.groupBy("node").agg(F.min("other").alias("least"))
    if upwards:
        tied = (ends.join(least, "node").filter(F.col("other") > F.col("node"))
                .select(F.col("other").alias("high"), F.least("node", "least").alias("low")))
    else:
        tied = (ends.join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
                .union(least.select(F.col("node").alias("high"), F.col("least").alias("low"))))
    return tied.filter(F.col("high") != F.col("low")).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` for every node that is not the smallest of its component.

    Alternating star steps shrink every component to a star around its smallest
    node in a number of rounds that grows with the logarithm of its size. Every
    round is written to the shared scratch folder, and only a count and a
    checksum reach the driver.
    """
    spark = links.sparkSession
    now = materialize(spark, links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                      .filter(F.col("high") != F.col("low")).distinct(), "links")

    def summary(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())

    seen = summary(now)
    while seen[0]:
        now = materialize(spark, _stars(_stars(now, upwards=True), upwards=False), "links")
        found = summary(now)
        if found == seen:
            break
        seen = found
    return now.select(F.col("high").alias("node"), F.col("low").alias("component"))
