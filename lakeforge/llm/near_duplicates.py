"""Groups of documents that share most of their word shingles.

A document's set holds its distinct runs of five lower-cased words. Two
documents are linked if the intersection of their sets is at least 80% of the
union, and links are followed to groups. The steps are:

1. Copies with equal sets are folded into one.
2. Sets that may be similar are brought together: 32 keys of four minimum hashes
   each bring a pair of 80% together with a probability above 0.9999999.
3. Every such neighbourhood is searched exactly with a signature tree, which
   returns no more links than sets.

A neighbourhood too large for one task is cut into blocks. Each block is searched
alone, together with one set common to all blocks, which ties large groups of
near copies together. Only sets that are still apart from it then visit the
other blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.components import connected_components
from lakeforge.llm.signature_tree import similar_sets
from lakeforge.llm.words import find_words, mix, slices, windows
from lakeforge.plans.common import materialize

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, BAND_ROWS = 32, 4
BLOCK_WEIGHT = 1 << 20
SET_WEIGHT = 200
MARK_WORDS = 1 << 20

_FACTORS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text.

    A text of fewer than five words has one shingle, all its words; one without
    words has none.
    """
    words = find_words(texts, lower=True)
    hashes, first = windows(words, SHINGLE_WORDS)
    at = np.searchsorted(first, words.offsets)
    for k in range(len(texts)):
        a, b = words.offsets[k], words.offsets[k + 1]
        if 0 < b - a < SHINGLE_WORDS:
            yield mix(np.array([int.from_bytes(hashlib.blake2b(
                words.hashes[a:b].tobytes(), digest_size=8).digest(), "little")], dtype=np.uint64))
        else:
            yield np.unique(hashes[at[k]:at[k + 1]])


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of which similar sets share at least one."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for k in range(0, len(shingles), 512):
        np.minimum(least, (shingles[None, k:k + 512] * _FACTORS[:, None]).min(axis=1), out=least)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, BAND_ROWS).T:
        keys = mix(keys + row)
    return keys.view(np.int64)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        sizes, keys, bands = [], [], []
        for s in shingle_sets(part.column("text")):
            sizes.append(len(s))
            keys.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
            bands.append(band_keys(s) if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "bands"])


def _marks(nodes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit for the hash of every node."""
    bit = F.xxhash64("node")
    words = (nodes.groupBy(F.pmod(F.shiftright(bit, 6), F.lit(MARK_WORDS)).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(xxhash64(node) & 63 as int))")).alias("bits")).toArrow())
    out = np.zeros(MARK_WORDS, dtype=np.int64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return out


def _neighbour_sets(source: DataFrame, areas: DataFrame) -> DataFrame:
    """Shingle sets of the documents in ``areas``.

    Texts stay where they are: every task passes on only documents whose bit is
    set, as small sets, and the join then drops the few that are there by chance.
    """
    marks = source.sparkSession.sparkContext.broadcast(_marks(areas))
    kind = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            key = part.column("key").to_numpy()
            hit = (marks.value[(key >> 6) % MARK_WORDS] >> (key & 63)) & 1
            part = part.filter(pa.array(hit.astype(bool)))
            sets = list(shingle_sets(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) + SET_WEIGHT for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "weight", "shingles"])

    return (source.filter(F.col("doc_id").isNotNull()).withColumn("key", F.xxhash64("doc_id"))
            .mapInArrow(run, f"doc_id {kind}, weight long, shingles binary")
            .join(areas, F.col("doc_id") == F.col("node")).drop("doc_id"))


def _search(table: pa.Table) -> pa.Table:
    nodes = table.column("node")
    sets = [np.frombuffer(s, dtype=np.uint64) for s in table.column("shingles").to_pylist()]
    found = similar_sets(sets, PERCENT, table.column("label").to_pylist())
    return pa.table({"a": nodes.take(pa.array([a for a, _ in found], pa.int64())),
                     "b": nodes.take(pa.array([b for _, b in found], pa.int64()))})


def _links_within(members: DataFrame) -> DataFrame:
    """Links between ``members`` (``node``, ``area``, ``weight``, ``shingles``) of the same area."""
    spark, kind = members.sparkSession, members.schema["node"].dataType.simpleString()
    areas = members.groupBy("area").agg(F.ceil(F.sum("weight") / BLOCK_WEIGHT).cast("int").alias("n_blocks"))
    placed = members.join(areas, "area").withColumn("home", F.pmod(F.xxhash64("node"), "n_blocks").cast("int"))
    everywhere = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    blocks = placed.withColumn("block", F.explode(
        F.when(F.col("node") == F.col("area"), everywhere).otherwise(F.array("home"))))
    near = materialize(spark, blocks.withColumn("label", F.col("node")).groupBy("area", "block")
                       .applyInArrow(_search, f"a {kind}, b {kind}"), "near-links")
    if areas.filter("n_blocks > 1").isEmpty():
        return near

    labels = connected_components(near, "a", "b")
    split = placed.filter("n_blocks > 1").join(labels, "node", "left").withColumn(
        "label", F.coalesce("component", "node")).drop("component")
    centre = split.filter(F.col("node") == F.col("area")).select("area", F.col("label").alias("main")).distinct()
    apart = split.join(centre, "area").filter(F.col("label") != F.col("main")).drop("main")
    rounds = apart.groupBy("area").agg(F.ceil(F.sum("weight") / BLOCK_WEIGHT).cast("int").alias("n_rounds"))
    at_home = split.join(rounds, "area").select(
        "node", "area", "label", "shingles", F.col("home").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("n_rounds") - 1)).alias("round"))
    visits = (apart.join(rounds, "area").withColumn("block", F.explode(everywhere))
              .filter(F.col("block") != F.col("home"))
              .select("node", "area", "label", "shingles", "block",
                      F.pmod(F.xxhash64("node", F.lit(1)), "n_rounds").cast("int").alias("round")))
    far = at_home.union(visits).groupBy("area", "block", "round").applyInArrow(_search, f"a {kind}, b {kind}")
    return near.union(far)


def group_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    ``component_id`` is the smallest id that links lead to, the document's own
    included. Null and empty texts, and those without words, are linked with
    nothing. Rows without an id are grouped with their exact copies only. Other
    columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    rows = materialize(spark, source.mapInArrow(
        _summaries, f"doc_id {kind}, n_shingles long, set_key binary, bands array<long>"), "shingle-summaries")
    copies = materialize(spark, rows.filter(F.col("set_key").isNotNull() & F.col("doc_id").isNotNull())
                         .groupBy("set_key").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")),
                         "distinct-sets")
    keys = copies.select("node", F.explode("bands").alias("key"))
    met = keys.groupBy("key").agg(F.min("node").alias("least"), F.count("*").alias("n")).filter("n > 1")
    areas = connected_components(keys.join(met, "key"), "node", "least")
    areas = materialize(spark, areas.union(areas.select("component", "component").distinct())
                        .toDF("node", "area"), "neighbourhoods")
    members = materialize(spark, _neighbour_sets(source, areas), "neighbour-sets")
    groups = connected_components(_links_within(members), "a", "b")
    named = copies.join(groups, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    return rows.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_first(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each group: that of the smallest id, or one of several equal to it.

    Texts are told apart by id and content, so different texts with the same id
    stay. Rows without an id are grouped like others, and come after those with one.
    """
    key, body = F.col(f"`{doc_id}`"), F.col(f"`{text}`").cast("string")
    mark = F.md5(F.concat_ws("\0", F.coalesce(key.cast("string"), F.lit("")), F.coalesce(body, F.lit(""))).cast("binary"))
    marked = docs.select(mark.alias("mark"), key.alias("id"), body.alias("text"))
    groups = group_documents(marked, "mark").select("doc_id", "component_id").distinct()
    kept = (marked.select("mark", "id").join(groups, F.col("mark") == F.col("doc_id")).groupBy("component_id")
            .agg(F.min(F.struct(F.col("id").isNull(), "id", "mark"))["mark"].alias("kept_mark")).select("kept_mark"))
    return docs.join(kept, mark == F.col("kept_mark")).dropDuplicates(["kept_mark"]).drop("kept_mark")
