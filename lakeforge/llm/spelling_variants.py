"""Grouping words with their more frequent spelling.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. To find them without comparing all words, letters are reduced to a few
symbols. Near words have equal or near reduced words, and a reduced word has few
possible neighbours: every one is generated and joined with the reduced vocabulary.
The words behind each match are then compared letter by letter. A word with one
letter more is found from that word, by deletion, so insertions need no generating.

Reduced words are written as 64-bit polynomials, from which all neighbours follow by
arithmetic. Memory is linear in a word's length. A chance collision only adds a
pair that the comparison rejects.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.words import mix
from lakeforge.plans.common import materialize

RUN = r"[A-Za-zÀ-ÿ]{%d,}+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = 4
LONG = 60
CELLS = 1 << 20
_BASE = pow(0x9E3779B97F4A7C15, 5, 1 << 64)
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def letter_runs(text: Column, min_letters: int = 1) -> Column:
    """Runs of at least so many Latin letters, with A-Z in lower case; a null text has none."""
    found = F.regexp_extract_all(text, F.lit(RUN % min_letters), F.lit(0))
    return F.transform(F.coalesce(found, F.array().cast("array<string>")), lambda run: F.translate(run, UPPER, UPPER.lower()))


def count_words(occurrences: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """Words (column ``word``, one row for each occurrence) that are long and frequent enough, with their count ``n``."""
    return (occurrences.filter(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= min_count))


def _reduced(letters: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Code of every reduced word, and sorted codes of all words one deletion or replacement away.

    ``letters`` has one word of the same length on every row.
    """
    values = mix(np.arange(1, symbols + 1, dtype=np.uint64))
    powers = np.full(letters.shape[1] + 1, _BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)[:-1]
    own = values[mix(letters.astype(np.uint64)) % np.uint64(symbols)]
    before = np.zeros((len(letters), letters.shape[1] + 1), dtype=np.uint64)
    np.cumsum(own * powers, axis=1, out=before[:, 1:])
    code = before[:, -1:]
    deleted = before[:, :-1] + (code - before[:, 1:]) * _INVERSE
    replaced = [code + (value - own) * powers for value in values]
    return code[:, 0], np.sort(np.concatenate([deleted, *replaced], axis=1), axis=1)


def _codes(batches: Iterator[pa.RecordBatch], symbols: int, near: bool) -> Iterator[pa.RecordBatch]:
    """Put a word's ``code``, or with ``near`` those of its whole neighbourhood, in place of its first column."""
    for batch in batches:
        words = batch.column(0).to_pylist()
        points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        length = np.array([len(w) for w in words], dtype=np.int64)
        start = np.cumsum(length) - length
        for size in np.unique(length):
            same = np.flatnonzero(length == size)
            step = max(1, CELLS // (int(size) * (symbols + 1) + 1))
            for some in (same[k:k + step] for k in range(0, len(same), step)):
                code, codes = _reduced(points[start[some, None] + np.arange(size)], symbols)
                if near:
                    new = np.ones(codes.shape, dtype=bool)
                    new[:, 1:] = codes[:, 1:] != codes[:, :-1]
                    some, code = np.repeat(some, new.sum(axis=1)), codes[new]
                yield pa.record_batch([pa.array(code.view(np.int64)), *batch.take(pa.array(some)).columns[1:]],
                                      names=["code", *batch.schema.names[1:]])


def _coded(words: DataFrame, symbols: int, near: bool, **carried: Column) -> DataFrame:
    """Reduce the words; every row has a ``code`` and the carried columns of its word."""
    rows = words.select(F.col("word").alias("_reduce"), *[c.alias(name) for name, c in carried.items()])
    schema = ", ".join(["code long", *[f"{name} {kind}" for name, kind in rows.dtypes[1:]]])
    return rows.mapInArrow(lambda batches: _codes(batches, symbols, near), schema)


def near_pairs(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """All pairs of near words, each once, as ``word``, ``n``, ``other`` and ``other_n``.

    ``words`` has distinct words of at least one letter and their counts. A word goes
    along with all its neighbours; a very long one is fetched for the matches only.
    """
    word, n, is_long = F.col("word"), F.col("n"), F.length("word") > LONG
    others = _coded(words, symbols, False, other=word, other_n=n)
    short = _coded(words.filter(~is_long), symbols, True, word=word, n=n).join(others, "code")
    long = (_coded(words.filter(is_long), symbols, True, id=F.xxhash64(word)).join(others, "code")
            .join(words.filter(is_long).select(F.xxhash64(word).alias("id"), "word", "n"), "id"))
    once = (F.length("word") > F.length("other")) | (
        (F.length("word") == F.length("other")) & (F.col("word") < F.col("other")))
    return (short.select("word", "n", "other", "other_n").union(long.select("word", "n", "other", "other_n"))
            .filter(once & (F.levenshtein("word", "other", 1) == 1)))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from every ``word`` to the last; the result has ``word`` and ``root``.

    A form is always more frequent than its word, so there are no circles. Each round
    doubles the steps taken.
    """
    spark, moved = forms.sparkSession, True
    chain = materialize(spark, forms.select("word", F.col("form").alias("root")), "spelling-forms")
    while moved:
        further = chain.select(F.col("word").alias("root"), F.col("root").alias("next"))
        chain = materialize(spark, chain.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-forms")
        moved = bool(chain.filter("moved").head(1))
        chain = chain.select("word", "root")
    return chain


def group_variants(words: DataFrame, times: int = 5, symbols: int = SYMBOLS) -> DataFrame:
    """Give every word the form that it is probably a variant of.

    ``words`` has distinct words and their counts ``n``; rows without either, and empty
    words, are left out, as are other columns. The form is the most frequent near word
    (of equals, the first in code-point order), if it occurs at least ``times`` times as
    often; else it is null. ``root`` is the last of a chain of forms, or the word itself.
    ``n_near`` counts near words, ``form_n`` is the form's count.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variants")
    spark = words.sparkSession
    words = materialize(spark, words.select("word", F.col("n").cast("long").alias("n"))
                        .filter((F.length("word") > 0) & F.col("n").isNotNull()), "spelling-words")
    sides = F.array(F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")),
                    F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = (near_pairs(words, symbols).select(F.inline(sides)).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best")))
    near_n, near = -F.col("best")["col1"], F.col("best")["near"]
    chosen = near_n >= times * F.col("n")
    found = materialize(spark, words.join(best, "word", "left").select(
        "word", F.when(chosen, near).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, near_n).alias("form_n")), "spelling-variants")
    roots = last_forms(found.filter(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
