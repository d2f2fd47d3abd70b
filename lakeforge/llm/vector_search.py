"""Exact nearest vectors by inner product, through an index of pivot distances.

Every vector is filed under its nearest pivot and its distance to it, in rings
around the pivot. By the triangle inequality, a ring bounds how near its vectors
can be to a query, and with their greatest norm, how large an inner product can
get. A query first searches the rings with the highest bounds. That gives a score
to beat, and the remaining rings whose bound lies below it are left out.

Equal vectors are searched once, and only the smallest ids among them kept: no
others can be in a result. Rings are cut into blocks, and so are the queries that
search a ring, so a crowded one is shared by many tasks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeforge.plans.common import materialize

PIVOTS, RINGS = 16, 8
SAMPLE_ROWS = 4096
BLOCK_ROWS = 4096
QUERY_ROWS = 4096
EXACT_FLOAT = float(1 << 52)


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dims)


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    return np.stack([np.sqrt(((x - p) ** 2).sum(axis=1)) for p in pivots], axis=1)


def choose_pivots(sample: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Vectors far from each other: each is the farthest from those before it."""
    sample = sample.astype(np.float64)
    chosen, gap = [0], None
    while len(chosen) < min(n, len(sample)):
        new = _distances(sample, sample[chosen[-1:]])[:, 0]
        gap = new if gap is None else np.minimum(gap, new)
        if gap.max() == 0:
            break
        chosen.append(int(gap.argmax()))
    return sample[chosen]


def bounds(queries: np.ndarray, pivots: np.ndarray, rings: dict[str, np.ndarray]) -> np.ndarray:
    """For each query and ring, a number that no inner product with its vectors exceeds."""
    far = _distances(queries, pivots)[:, rings["pivot"]]
    gap = np.maximum(0, np.maximum(far - rings["outer"], rings["inner"] - far))
    squares = (queries.astype(np.float64) ** 2).sum(axis=1)[:, None]
    most = np.minimum((squares + rings["norm"] ** 2 - gap ** 2) / 2, np.sqrt(squares) * rings["norm"])
    return most + 1e-9 * (squares + rings["norm"] ** 2) + 1


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point as long as all sums are exact there."""
    x, y = a.astype(np.float64), b.astype(np.float64)
    if np.sqrt((x ** 2).sum(axis=1).max() * (y ** 2).sum(axis=1).max()) < EXACT_FLOAT:
        return (x @ y.T).astype(np.int64)
    return a @ b.T


def _best(table: pa.Table, dims: int, k: int) -> pa.Table:
    """The ``k`` best ids of a block for each query in it."""
    asks = table.filter(table.column("query").is_valid())
    rows = table.filter(table.column("query").is_null())
    out: dict[str, list] = {"query": [], "id": [], "score": []}
    if asks.num_rows and rows.num_rows:
        ids = rows.column("ids").combine_chunks()
        each, ids = ids.value_lengths().to_numpy(zero_copy_only=False), ids.flatten().to_numpy()
        stored = np.repeat(np.arange(rows.num_rows), each)
        x, numbers = _matrix(rows.column("vector"), dims), asks.column("query").to_numpy()
        queries = _matrix(asks.column("vector"), dims)
        for at in range(0, len(queries), 256):
            scores = _products(queries[at:at + 256], x)
            for number, score in zip(numbers[at:at + 256], scores):
                if len(score) > k:
                    least = np.partition(score, len(score) - k)[len(score) - k]
                    near = np.flatnonzero(score[stored] >= least)
                else:
                    near = np.arange(len(ids))
                top = near[np.lexsort((ids[near], -score[stored[near]]))[:k]]
                out["query"] += [number] * len(top)
                out["id"] += ids[top].tolist()
                out["score"] += score[stored[top]].tolist()
    return pa.table({name: pa.array(v, pa.int64()) for name, v in out.items()})


def _deal(chosen: DataFrame, index: DataFrame, n_blocks) -> DataFrame:
    """Queries and stored vectors by ``ring``, ``block`` and ``part``: every block meets every part of the queries.

    ``n_blocks`` is the number of blocks of a row's ring. Rings without queries are left out.
    """
    parts = F.broadcast(chosen.groupBy("ring").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("n_parts")))
    asks = (chosen.join(parts, "ring").withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
            .select("ring", "block", F.pmod(F.xxhash64("query"), "n_parts").cast("int").alias("part"),
                    "query", "vector", F.lit(None).cast("array<long>").alias("ids")))
    items = (index.join(parts, "ring").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)))
             .select("ring", F.pmod(F.xxhash64("vector"), n_blocks).cast("int").alias("block"), "part",
                     F.lit(None).cast("long").alias("query"), "vector", "ids"))
    return asks.union(items)


def nearest(vectors: DataFrame, is_query, k: int = 5, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` best others.

    ``vectors`` has integer ids, taken to be unique, and arrays of integers;
    ``is_query`` is a condition on its rows. Ties go to the smaller id. Null
    vectors, those with null components and rows without an id take no part;
    shorter vectors count as filled up with zeros. Scores must fit 64 bits.
    """
    spark = vectors.sparkSession
    ok = F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    rows = materialize(spark, vectors.select(
        F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<long>").alias("vector"),
        is_query.alias("asks")).filter(ok), "vectors")
    dims = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("vector")))
    rows = rows.withColumn("vector", padded)

    first = Window.partitionBy("vector").orderBy("id")
    stored = (rows.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= k + 1)
              .groupBy("vector").agg(F.collect_list("id").alias("ids")))
    sample = _matrix(rows.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(SAMPLE_ROWS)
                     .toArrow().column("vector"), dims) if dims else np.zeros((0, 0))
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = choose_pivots(sample)
    width = max(float(_distances(sample, pivots).min(axis=1).max()) / RINGS, 1e-9)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = _matrix(b.column("vector"), dims)
            far = _distances(x, pivots)
            pivot, near = far.argmin(axis=1), far.min(axis=1)
            ring = np.minimum(near / width, RINGS - 1).astype(np.int64)
            norm = np.sqrt((x.astype(np.float64) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [b.column("vector"), b.column("ids"), pa.array(pivot * RINGS + ring, pa.int32()),
                 pa.array(near), pa.array(norm)], ["vector", "ids", "ring", "distance", "norm"])

    index = materialize(spark, stored.mapInArrow(
        file, "vector array<long>, ids array<long>, ring int, distance double, norm double"), "vector-index")
    found = index.groupBy("ring").agg(F.min("distance"), F.max("distance"), F.max("norm"), F.count("*")).toArrow()
    number, inner, outer, norm, count = (c.to_numpy() for c in found.columns)
    rings = {"pivot": number // RINGS, "inner": inner, "outer": outer, "norm": norm}
    blocks = dict(zip(number.tolist(), (-(-count // BLOCK_ROWS)).tolist()))
    n_blocks = F.element_at(F.create_map(*[F.lit(int(x)) for pair in blocks.items() for x in pair]), F.col("ring"))

    asked = materialize(spark, rows.filter("asks").groupBy("vector").agg(F.min("id").alias("query")), "vector-queries")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rings that a query searches: the first few by bound, or the rest that can beat ``least``."""
        for b in batches:
            limit = bounds(_matrix(b.column("vector"), dims), pivots, rings)
            order = np.argsort(-limit, axis=1, kind="stable")
            before = np.cumsum(count[order], axis=1) - count[order]
            early = np.zeros(limit.shape, dtype=bool)
            np.put_along_axis(early, order, before <= k, axis=1)
            if "least" in b.schema.names:
                least = b.column("least").to_numpy(zero_copy_only=False)
                early = ~early & ~(limit < least[:, None])
            row, ring = np.nonzero(early)
            yield pa.RecordBatch.from_arrays(
                [b.column("query").take(pa.array(row)), b.column("vector").take(pa.array(row)),
                 pa.array(number[ring], pa.int32())], ["query", "vector", "ring"])

    def search(queries: DataFrame) -> DataFrame:
        chosen = materialize(spark, queries.mapInArrow(choose, "query long, vector array<long>, ring int"), "vector-rings")
        return materialize(spark, _deal(chosen, index, n_blocks).groupBy("ring", "block", "part").applyInArrow(
            lambda table: _best(table, dims, k + 1), "query long, id long, score long"), "vector-scores")

    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")

    def top(scores: DataFrame) -> DataFrame:
        return scores.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k + 1)

    early = search(asked)
    least = top(early).filter(F.col("n") == k + 1).select("query", F.col("score").cast("double").alias("least"))
    late = search(asked.join(least, "query", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf")))))
    results = (top(early.union(late)).groupBy("query")
               .agg(F.sort_array(F.collect_list(F.struct("n", "id", "score"))).alias("found")))
    others = F.slice(F.filter("found", lambda x: x.id != F.col("query_id")), 1, k)
    return (rows.filter("asks").select(F.col("id").alias("query_id"), "vector").join(asked, "vector")
            .join(results, "query").select("query_id", F.posexplode(others).alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.id").alias("vec_id"), "hit.score"))
