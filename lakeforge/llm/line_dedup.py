"""Removing lines that many documents share.

A line is compared by hashes of its key: the line without blanks at both ends and with
A-Z in lower case. Hashes are dealt out by range and sorted by document and position, so
each task streams along its lines and counts every document where a key first occurs in
it. The documents of one key are spread over up to ``SPREAD`` neighbouring ranges, which
are counted apart and added up; a line that a third of all documents hold needs no
task of its own. Dropped positions come back as one bitmap for each document
that loses a line, and only these meet the texts.

Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeforge.plans.common import materialize

BLANKS = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPREAD = 256
WORD_BITS = 64


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one, which is empty."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _version(text: Column) -> Column:
    """Tells texts with the same document id apart."""
    return F.xxhash64(text)


def line_keys(docs: DataFrame) -> DataFrame:
    """Hashes of all keys that are not empty, with their document and position."""
    lines = F.posexplode(split_lines(F.translate("text", UPPER, UPPER.lower()))).alias("position", "line")
    key = F.btrim("line", F.lit(BLANKS))
    return (docs.select("doc_id", _version(F.col("text")).alias("version"), lines)
            .select("doc_id", "version", "position", key.alias("key")).filter(F.col("key") != "")
            .select(F.xxhash64("key").alias("hash"), F.hash("key").alias("check"),
                    F.pmod(F.xxhash64("doc_id", "version"), F.lit(SPREAD)).alias("spread"), "doc_id", "version", "position"))


def drop_bitmaps(docs: DataFrame, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """Which lines to keep, for every document that loses some.

    A key found in at least ``min_docs`` documents loses all its lines; with
    ``keep_first``, all but the first one, by document id and position. Rows with the
    same id and text are one document. Rows of the result have ``doc_id``, ``version``
    (see ``_version``) and ``keep``: 64 lines for each number, lowest bit first, set
    for lines that stay. Lines beyond the last number stay.
    """
    piece = ["hash", "check", "spread"]
    stream = Window.partitionBy(*piece).orderBy("doc_id", "version", "position")
    same = F.lag("doc_id").over(stream).eqNullSafe(F.col("doc_id")) & F.lag("version").over(stream).eqNullSafe(F.col("version"))
    lines = materialize(docs.sparkSession, line_keys(docs).repartitionByRange(*piece).withColumn("is_new", ~same), "line-keys")
    place = F.struct("doc_id", "version", "position")
    first = [F.min(place).alias("first")] if keep_first else []
    pieces = lines.groupBy(*piece).agg(F.count_if("is_new").alias("n_docs"), *first)
    whole = Window.partitionBy("hash", "check")
    common = (pieces.withColumns({"n_docs": F.sum("n_docs").over(whole)} | ({"first": F.min("first").over(whole)} if keep_first else {}))
              .filter(F.col("n_docs") >= min_docs))
    dropped = lines.join(common.drop("n_docs"), piece)
    if keep_first:
        dropped = dropped.filter(~place.eqNullSafe(F.col("first")))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("position") % WORD_BITS)
    marks = (dropped.groupBy("doc_id", "version", F.floor(F.col("position") / WORD_BITS).cast("int").alias("at"))
             .agg(F.bit_or(bit).alias("bits")))
    found = F.sort_array(F.collect_list(F.struct("at", "bits")))
    return (marks.groupBy("doc_id", "version").agg(found.alias("found"))
            .select("doc_id", "version", _filled(F.col("found")).alias("keep")))


def _filled(found: Column) -> Column:
    """Numbers of the bitmap from the first to the last that drops a line."""
    def entry(mark: Column, k: Column) -> Column:
        gap = mark["at"] - F.coalesce(F.get(found, k - 1)["at"], F.lit(-1)) - 1
        return F.concat(F.array_repeat(F.lit(-1).cast("long"), gap), F.array(F.bitwise_not(mark["bits"])))

    return F.flatten(F.transform(found, entry))


def kept_lines(text: Column, keep: Column) -> Column:
    """The lines of a text that its bitmap keeps; all without a bitmap."""
    def stays(_: Column, k: Column) -> Column:
        word = F.coalesce(F.get(keep, F.floor(k / WORD_BITS).cast("int")), F.lit(-1).cast("long"))
        return F.getbit(word, k % WORD_BITS) == 1

    return F.when(keep.isNull(), split_lines(text)).otherwise(F.filter(split_lines(text), stays))


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``keep`` of every document; ``keep`` is null where all lines stay."""
    b = bitmaps.select(F.col("doc_id").alias("b_id"), F.col("version").alias("b_version"), "keep")
    return docs.select("doc_id", "text").join(
        b, F.col("doc_id").eqNullSafe(F.col("b_id")) & (_version(F.col("text")) == F.col("b_version")), "left").select(
        "doc_id", "text", "keep")
