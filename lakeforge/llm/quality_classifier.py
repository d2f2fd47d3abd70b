"""Text quality as an ordinal regression on graded ratings.

Raters give grades 0 (worst) to K-1 (best). A cumulative-link model explains
them by one score per text and K-1 ordered thresholds: the probability of a
grade of at most k is ``sigmoid(threshold[k] - score)``. The score is a sum of
weights of hashed text features, shared by all grades. The model gives each
text an expected grade and the probability of reaching a wanted grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.quality_rules import TextFacts
from lakeforge.llm.words import find_words, mix, slices, sums

FEATURE_BITS = 18
SHARE_STEPS = np.array([0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.8])
LINK_FLOOR = 1e-12


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text, and the offsets of the texts in them.

    Features are the lower-cased words, and the steps that some shares of the
    text exceed: symbols, capitals, repeated words, stutters and repeated lines.
    """
    words, facts = find_words(texts, lower=True), TextFacts(texts)
    per_word = np.maximum(facts.n_words, 1)
    shares = [facts.n_symbols / per_word, facts.large_share, facts.n_repeat_words / per_word,
              facts.n_stutters / per_word, facts.n_dup_lines / np.maximum(facts.n_lines, 1)]
    above = np.concatenate([share[:, None] > SHARE_STEPS for share in shares], axis=1)
    text, step = np.nonzero(above)
    hashes = np.concatenate((words.hashes, mix(step.astype(np.uint64) + np.uint64(1))))
    rows = np.concatenate((words.text_index(), text)).astype(np.uint64)
    found = np.unique((rows << np.uint64(FEATURE_BITS)) | (hashes >> np.uint64(64 - FEATURE_BITS)))
    offsets = np.searchsorted(found >> np.uint64(FEATURE_BITS), np.arange(len(texts) + 1))
    return (found & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int32), offsets


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, columns: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of at least grade 1, 2, ... for each text."""
        score = sums(self.weights[columns], offsets)
        return _sigmoid(score[:, None] - self.thresholds[None, :])


def fit(columns: np.ndarray, offsets: np.ndarray, grades: np.ndarray, n_grades: int,
        ridge: float = 0.3, steps: int = 300, rate: float = 0.05, least_z: float = 5.0) -> OrdinalModel:
    """Maximum likelihood with a ridge penalty, by Adam on all rows at once.

    Thresholds stay in order because the gaps between them are fitted as
    logarithms. Only features whose texts differ in grade from the others by
    ``least_z`` standard errors get a weight: with some 100,000 features, smaller
    differences arise by chance.
    """
    size = 1 << FEATURE_BITS
    rows = np.repeat(np.arange(len(grades), dtype=np.int32), np.diff(offsets))
    count = np.bincount(columns, minlength=size)
    usable = np.zeros(size, dtype=bool)
    for k in range(1, n_grades):
        off = (grades >= k) - np.mean(grades >= k)
        spread = np.sqrt(np.maximum(count, 1) * max(np.mean(off ** 2), 1e-9))
        usable |= np.abs(np.bincount(columns, weights=off[rows], minlength=size)) > least_z * spread
    kept = usable[columns]
    offsets, columns, rows = np.concatenate(([0], np.cumsum(kept)))[offsets], columns[kept], rows[kept]
    start = np.concatenate(([-2.0], np.zeros(n_grades - 2)))
    value = np.concatenate((np.zeros(size), start))
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        w, t = value[:size], np.cumsum(np.concatenate((value[size:size + 1], np.exp(value[size + 1:]))))
        score = sums(w[columns], offsets)
        edges = np.concatenate(([-np.inf], t, [np.inf]))
        upper, lower = _sigmoid(edges[grades + 1] - score), _sigmoid(edges[grades] - score)
        chance = np.maximum(upper - lower, LINK_FLOOR)
        up, low = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        slope = np.zeros_like(value)
        slope[:size] = np.bincount(columns, weights=(up - low)[rows], minlength=size) + ridge * w
        by_edge = np.bincount(grades, weights=-up, minlength=n_grades)[:-1] + np.bincount(
            grades, weights=low, minlength=n_grades)[1:]
        later = np.cumsum(by_edge[::-1])[::-1]
        slope[size], slope[size + 1:] = later[0], later[1:] * np.exp(value[size + 1:])
        slope[:size] *= usable
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    t = np.cumsum(np.concatenate((value[size:size + 1], np.exp(value[size + 1:]))))
    return OrdinalModel(value[:size].astype(np.float32), t)


def train(docs: DataFrame, ratings: DataFrame, n_grades: int, doc_id: str = "doc_id", text: str = "text",
          grade: str = "grade", max_ratings: int = 20_000) -> OrdinalModel:
    """Fit the model on at most ``max_ratings`` rated documents, picked by a hash of their id.

    Only features of the picked texts reach the driver. Ratings that are null or
    outside the grades are ignored; without any, every text gets the best grade.
    """
    rated = (ratings.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{grade}`").cast("int").alias("grade"))
             .filter(F.col("doc_id").isNotNull() & F.col("grade").between(0, n_grades - 1))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_ratings))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            columns, offsets = features(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(columns))
            yield pa.RecordBatch.from_arrays([part.column("key"), part.column("grade"), lists],
                                             ["key", "grade", "features"])

    found = (docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
             .join(F.broadcast(rated), "doc_id")
             .select(F.xxhash64("doc_id", "text").alias("key"), "grade", "text")
             .mapInArrow(run, "key long, grade int, features array<int>")
             .toArrow().sort_by([("key", "ascending"), ("grade", "ascending")]).combine_chunks())
    if not found.num_rows:
        return OrdinalModel(np.zeros(1 << FEATURE_BITS, dtype=np.float32), np.full(n_grades - 1, -50.0))
    lists = found.column("features").combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    return fit(lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(sizes))),
               found.column("grade").to_numpy(), n_grades)


def rate(docs: DataFrame, model: OrdinalModel, wanted: int, doc_id: str = "doc_id",
         text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``expected_grade`` and ``p_wanted``.

    ``p_wanted`` is the probability of a grade of at least ``wanted``. A null
    text counts as empty. Repeated rows give repeated results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            tails = model.tails(*features(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(tails.sum(axis=1)), pa.array(tails[:, wanted - 1])],
                ["doc_id", "expected_grade", "p_wanted"])

    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, expected_grade double, p_wanted double")


def select_good(docs: DataFrame, model: OrdinalModel, wanted: int, least: float = 0.5,
                text: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose ``p_wanted`` (see ``rate``) is at least ``least``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            tails = model.tails(*features(part.column(text)))
            yield part.filter(pa.array(tails[:, wanted - 1] >= least))

    return docs.mapInArrow(run, docs.schema)
