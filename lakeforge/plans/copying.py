"""Finding answer sheets that were probably copied, by the wrong answers that two candidates share.

Right answers say little, since able candidates agree on them. The same wrong choice on item
after item hardly comes about by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge import presets
from lakeforge.plans.items import BLANK, DOUBLE_MARK, NOT_POSED
from lakeforge.sources.scratch import materialize

NO_ANSWER = (NOT_POSED, BLANK, DOUBLE_MARK)
LEAST_SHARED, LEAST_SIMILARITY = 20, 0.8
BANDS, BAND_HASHES = 32, 8


def wrong_answers(subjects: list[str] = presets.SUBJECTS) -> Column:
    """All wrong answers of a registration, each as '<subject>:<booklet>:<item>:<choice>'; blanks and double marks are none."""
    @F.arrow_udf("array<string>")
    def named(*columns: pa.Array) -> pa.Array:
        found = []
        for row in zip(*[c.to_pylist() for c in columns]):
            found.append([f"{subject}:{booklet}:{k}:{mark}"
                          for subject, booklet, sheet, key in zip(subjects, row[::3], row[1::3], row[2::3])
                          if booklet is not None and sheet and key
                          for k, (mark, right) in enumerate(zip(sheet, key), 1) if mark != right and mark not in NO_ANSWER])
        return pa.array(found, pa.list_(pa.string()))

    return named(*[c for s in subjects for c in (F.col(f"CO_PROVA_{s}").cast("string"), F.col(f"TX_RESPOSTAS_{s}"), F.col(f"TX_GABARITO_{s}"))])


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One key per band for every set of ``hashes``; similar sets of one place share at least one of them.

    Place and band are mixed into the key, so that sets are brought together by a single number.
    """
    random = np.random.default_rng(17)
    factors = random.integers(0, 1 << 63, (BANDS, BAND_HASHES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        if batch.num_rows:
            lists = batch.column("hashes")
            place = batch.column("place").to_numpy().view(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
            hashes, begin = lists.flatten().to_numpy().view(np.uint64), np.cumsum([0, *lists.value_lengths().to_pylist()[:-1]])
            for band, some in enumerate(factors):
                key = place + np.uint64(band)
                for factor in some:
                    least = np.minimum.reduceat(hashes * factor, begin)
                    key = (key ^ (least >> np.uint64(29)) ^ least) * np.uint64(0x9E3779B97F4A7C15)
                yield pa.record_batch({"id": batch.column("id"), "key": key.view(np.int64)})


def similar_pairs(sets: DataFrame, least_shared: int = LEAST_SHARED, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """Pairs of candidates from one place whose sets have enough in common.

    ``sets`` has ``id`` (long, unique), ``place`` (long) and ``items``, different texts. Returns
    ``candidate_1`` < ``candidate_2``, the number ``shared`` and the ``similarity``, shared items over
    all items of both. Rows without a place are left out.

    Only candidates who share a key of minimum hashes are compared, and then exactly, so
    a large town is never paired with itself as a whole. Of the pairs that are just similar
    enough at 0.8, 0.3% are missed; of more similar ones, fewer.
    """
    spark = sets.sparkSession
    large = materialize(spark, sets.filter(F.col("place").isNotNull() & (F.size("items") >= least_shared))
                        .select("id", "place", "items"), "answer-sets")
    hashed = large.select("id", "place", F.transform("items", lambda x: F.xxhash64(x)).alias("hashes"))
    keys = materialize(spark, hashed.mapInArrow(_band_keys, "id long, key long"), "answer-bands")
    pairs = materialize(spark, keys.withColumnRenamed("id", "candidate_1").join(keys.withColumnRenamed("id", "candidate_2"), "key")
                        .filter("candidate_1 < candidate_2").select("candidate_1", "candidate_2").distinct(), "answer-pairs")
    # Few candidates are in any pair, so only their long sets of answers are moved to the pairs.
    paired = pairs.select(F.explode(F.array("candidate_1", "candidate_2")).alias("id")).distinct()
    few = materialize(spark, large.join(paired, "id", "left_semi"), "paired-answer-sets")
    for k in (1, 2):
        pairs = pairs.join(few.select(*[F.col(c).alias(f"{to}_{k}") for c, to in (("id", "candidate"), ("place", "place"), ("items", "items"))]),
                           f"candidate_{k}")
    shared = F.size(F.array_intersect("items_1", "items_2")).cast("long")
    return (pairs.filter("place_1 = place_2").withColumn("shared", shared)
            .withColumn("similarity", F.col("shared") / (F.size("items_1") + F.size("items_2") - F.col("shared")))
            .filter((F.col("shared") >= least_shared) & (F.col("similarity") >= least_similarity))
            .select("candidate_1", "candidate_2", "shared", "similarity"))


def copied_sheets(rows: DataFrame) -> DataFrame:
    """Pairs of candidates from one school municipality who share most of their wrong answers.

    ``rows`` are registrations, one per number.
    """
    return similar_pairs(rows.select(F.col("NU_INSCRICAO").alias("id"), F.col("CO_MUNICIPIO_ESC").cast("long").alias("place"),
                                     wrong_answers().alias("items")))
