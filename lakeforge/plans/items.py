"""How exam items work: facility, discrimination and difficulty, from answer sheets and keys.

A sheet's answer to an item counts if both the sheet and its key reach the item and the sheet
does not mark it as not posed. Sheets are compared with their keys position by position.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge import presets
from lakeforge.operators.dedupe import dedupe_last
from lakeforge.operators.ordering import with_file_position
from lakeforge.sources.scratch import materialize
from lakeforge.sources.tables import registrations

NOT_POSED, BLANK, DOUBLE_MARK = "9", ".", "*"
WRONG, CORRECT = "wrong", "correct"
MAX_ROUNDS = 50


def compare_with_key(sheet: Column, key: Column) -> Column:
    """The outcome of every item: ``correct``, ``wrong``, '.' (blank), '*' (double mark) or null, not counted."""
    def outcome(mark: Column, right: Column) -> Column:
        return (F.when(mark.isNull() | right.isNull() | mark.isin("", NOT_POSED) | (right == ""), None)
                .when(mark.isin(BLANK, DOUBLE_MARK), mark).when(mark == right, CORRECT).otherwise(WRONG))

    return F.zip_with(F.split(sheet, ""), F.split(key, ""), outcome)


def answer_sheets(rows: DataFrame, subjects: list[str] = presets.SUBJECTS, keep: Sequence[str] = ()) -> DataFrame:
    """One row per candidate and subject with a booklet, a sheet and a key: ``outcomes`` and how many are ``right``.

    The columns ``keep`` of ``rows`` stay.
    """
    sheets = F.array(*[F.struct(
        F.lit(s).alias("subject"), F.col(f"CO_PROVA_{s}").alias("booklet"),
        F.col(f"TX_RESPOSTAS_{s}").alias("sheet"), F.col(f"TX_GABARITO_{s}").alias("key")) for s in subjects])
    return (rows.select(*keep, F.inline(sheets)).dropna(subset=["subject", "booklet", "sheet", "key"])
            .select(*keep, "subject", "booklet", compare_with_key(F.col("sheet"), F.col("key")).alias("outcomes"))
            .withColumn("right", F.size(F.filter("outcomes", lambda o: o == CORRECT))))


def item_statistics(sheets: DataFrame) -> DataFrame:
    """Counts, share of correct answers and discrimination of every item of every booklet.

    Discrimination is the correlation between a correct answer and the number of other
    correct answers on the sheet; null where either is the same on all sheets. It follows
    from sums, which tasks add up on their own, so no booklet is gathered anywhere.
    """
    answers = (sheets.select("subject", "booklet", "right", F.posexplode("outcomes").alias("at", "outcome"))
               .filter(F.col("outcome").isNotNull())
               .withColumn("x", (F.col("outcome") == CORRECT).cast("long"))
               .withColumn("rest", F.col("right") - F.col("x")))
    sums = answers.groupBy("subject", "booklet", (F.col("at") + 1).cast("long").alias("item")).agg(
        F.count(F.lit(1)).alias("answers"), F.count_if(F.col("outcome") == BLANK).alias("blanks"),
        F.count_if(F.col("outcome") == DOUBLE_MARK).alias("double_marks"), F.sum("x").alias("correct"),
        F.sum("rest").alias("r"), F.sum(F.col("rest") * F.col("rest")).alias("rr"), F.sum(F.col("x") * F.col("rest")).alias("xr"),
        F.min("rest").alias("least"), F.max("rest").alias("most"))
    n, share, mean = F.col("answers"), F.col("correct") / F.col("answers"), F.col("r") / F.col("answers")
    covariance = F.col("xr") / n - share * mean
    spread = F.sqrt(share * (1 - share) * (F.col("rr") / n - mean * mean))
    varies = (F.col("correct") > 0) & (F.col("correct") < n) & (F.col("least") < F.col("most"))
    return sums.select("subject", "booklet", "item", "answers", "blanks", "double_marks", "correct",
                       share.alias("correct_share"), F.when(varies, covariance / spread).alias("discrimination"))


def item_bias(sheets: DataFrame, group: str, first: str, second: str) -> DataFrame:
    """Whether an item favours one of two groups among equally strong candidates, for every item.

    Sheets of a booklet with as many right answers count as equally strong. ``odds_ratio`` is the
    odds of a correct answer in group ``first`` over those in ``second``, pooled over all
    strengths by Mantel and Haenszel's weights; null if its divisor is 0. Sheets of other groups
    are left out. ``answers_first`` and ``answers_second`` count the answers.
    """
    right, is_first = F.col("outcome") == CORRECT, F.col(group) == first
    tables = (sheets.filter(F.col(group).isin(first, second))
              .select(group, "subject", "booklet", "right", F.posexplode("outcomes").alias("at", "outcome"))
              .filter(F.col("outcome").isNotNull())
              .groupBy("subject", "booklet", (F.col("at") + 1).cast("long").alias("item"), "right")
              .agg(F.count_if(is_first & right).alias("a"), F.count_if(is_first & ~right).alias("b"),
                   F.count_if(~is_first & right).alias("c"), F.count_if(~is_first & ~right).alias("d")))
    n = F.col("a") + F.col("b") + F.col("c") + F.col("d")
    return tables.groupBy("subject", "booklet", "item").agg(
        F.sum(F.col("a") + F.col("b")).alias("answers_first"), F.sum(F.col("c") + F.col("d")).alias("answers_second"),
        F.try_divide(F.sum(F.col("a") * F.col("d") / n), F.sum(F.col("b") * F.col("c") / n)).alias("odds_ratio"))


@dataclass
class Booklet:
    """Difficulties of one booklet's items, and how many sheets answered each correctly."""

    correct: np.ndarray
    difficulty: np.ndarray


def _chances(posed: np.ndarray, right: np.ndarray, difficulty: np.ndarray) -> np.ndarray:
    """Chances of a correct answer at the best ability of every profile.

    The ability solves ``expected number right + ability = number right``, whose left
    side rises; Newton steps of at most 1 find it from anywhere.
    """
    ability = np.zeros(len(right))
    while True:
        chance = posed / (1 + np.exp(difficulty - ability[:, None]))
        step = (right - chance.sum(axis=1) - ability) / (1 + (chance * (1 - chance)).sum(axis=1))
        ability += np.clip(step, -1, 1)
        if np.abs(step).max(initial=0) < 1e-11:
            return chance


def _slopes(batches: Iterator[pa.RecordBatch], booklets: dict[tuple[str, int], Booklet]) -> Iterator[pa.RecordBatch]:
    """What a batch of profiles adds to the equations for its booklets' difficulties.

    Row ``item`` and column ``other`` of a booklet's curvature, with the abilities moving
    along; column 0 is the expected number of correct answers. Items count from 1.
    """
    for batch in batches:
        rows = batch.to_pandas()
        for (subject, booklet), some in rows.groupby(["subject", "booklet"]):
            difficulty = booklets[subject, booklet].difficulty
            n = len(difficulty)
            marks = "".join(p.ljust(n, "0") for p in some["posed"]).encode()
            posed = (np.frombuffer(marks, dtype=np.uint8).reshape(-1, n) == ord("1")).astype(float)
            sheets = some["sheets"].to_numpy(dtype=float)
            chance = _chances(posed, some["right"].to_numpy(dtype=float), difficulty)
            weight = chance * (1 - chance)
            shared = weight * (sheets / (1 + weight.sum(axis=1)))[:, None]
            found = np.column_stack([sheets @ chance, np.diag(sheets @ weight) - weight.T @ shared])
            item, other = np.indices(found.shape)
            yield pa.record_batch({
                "subject": pa.array([subject] * found.size), "booklet": pa.array([booklet] * found.size, pa.int64()),
                "item": item.ravel() + 1, "other": other.ravel(), "value": found.ravel()})


def fit_difficulties(sheets: DataFrame, items: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Fit a ``difficulty`` to every item that allows for the ability of those who answered it.

    The chance of a correct answer is ``1 / (1 + exp(difficulty - ability))``. Difficulties and
    abilities minimise the negative log-likelihood plus half the sum of their squares.

    Sheets with the same items posed and as many right have the same ability, so they are
    first counted as one profile. Every round finds the best abilities for the present
    difficulties, in tasks, and adds up the slope and curvature that the difficulties
    then have; a Newton step moves them. Rounds end when no expected share moved by
    more than ``tolerance`` of itself; the error left is about the square of that. The driver
    holds a booklet's equations, whose size depends on its items only.
    """
    spark = sheets.sparkSession
    posed = F.array_join(F.transform("outcomes", lambda o: F.when(o.isNull(), "0").otherwise("1")), "")
    profiles = materialize(spark, sheets.groupBy("subject", "booklet", F.rtrim(posed, F.lit("0")).alias("posed"), "right")
                           .agg(F.count(F.lit(1)).alias("sheets")).filter("posed != ''"), "answer-profiles")
    booklets: dict[tuple[str, int], Booklet] = {}
    for name, some in items.select("subject", "booklet", "item", "correct").toPandas().groupby(["subject", "booklet"]):
        correct = np.zeros(some["item"].max())
        correct[some["item"] - 1] = some["correct"]
        booklets[name] = Booklet(correct, np.zeros(len(correct)))
    for _ in range(MAX_ROUNDS if booklets else 0):
        sums = (profiles.mapInArrow(lambda batches: _slopes(batches, booklets),
                                    "subject string, booklet long, item long, other long, value double")
                .groupBy("subject", "booklet", "item", "other").agg(F.sum("value").alias("value")).toPandas())
        moved = 0.0
        for name, some in sums.groupby(["subject", "booklet"]):
            b = booklets[name]
            n = len(b.difficulty)
            found = np.zeros((n, n + 1))
            found[some["item"] - 1, some["other"]] = some["value"]
            slope = b.correct - found[:, 0] + b.difficulty
            new = b.difficulty - np.clip(np.linalg.solve(found[:, 1:] + np.eye(n), slope), -1, 1)
            moved = max(moved, np.abs(np.expm1(np.logaddexp(0, b.difficulty) - np.logaddexp(0, new))).max())
            b.difficulty = new
        if moved < tolerance:
            break
    else:
        if booklets:
            raise RuntimeError(f"difficulties still move by {moved:.1e} after {MAX_ROUNDS} rounds")
    rows = [(s, int(k), i, float(d)) for (s, k), b in booklets.items() for i, d in enumerate(b.difficulty, 1)]
    fitted = spark.createDataFrame(rows, "subject string, booklet long, item long, difficulty double")
    return items.join(fitted, ["subject", "booklet", "item"])


def _sheets(spark: SparkSession, base: str, keep: Sequence[str] = ()) -> DataFrame:
    """Answer sheets of the last delivered row of every registration."""
    columns = [f"{c}_{s}" for s in presets.SUBJECTS for c in ("CO_PROVA", "TX_RESPOSTAS", "TX_GABARITO")]
    rows = with_file_position(registrations(spark, base), "_pos").select("NU_INSCRICAO", "_pos", *columns, *keep)
    return answer_sheets(dedupe_last(rows, "NU_INSCRICAO", "_pos"), keep=keep)


def item_analysis(spark: SparkSession, base: str) -> DataFrame:
    """How many candidates answered every item, how many were right, and how well it tells them apart."""
    return item_statistics(_sheets(spark, base))


def item_bias_by_sex(spark: SparkSession, base: str) -> DataFrame:
    """Items that favour men (odds ratio above 1) or women among equally strong candidates."""
    return item_bias(_sheets(spark, base, ["TP_SEXO"]), "TP_SEXO", "M", "F").withColumnsRenamed(
        {"answers_first": "answers_m", "answers_second": "answers_f"})


def rasch_item_difficulty(spark: SparkSession, base: str) -> DataFrame:
    """The chance that a candidate of average ability answers an item correctly, for every item."""
    sheets = materialize(spark, _sheets(spark, base), "answer-sheets")
    items = materialize(spark, item_statistics(sheets), "item-statistics")
    return fit_difficulties(sheets, items).select(
        "subject", "booklet", "item", "answers", "correct", (1 / (1 + F.exp("difficulty"))).alias("expected_share"))
