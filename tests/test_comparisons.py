import random

import numpy as np
import pytest

from lakeforge.plans import comparisons


def candidates(n):
    """Made-up candidates of towns of very different size, some without a town, a label or a score."""
    rng = random.Random(4)
    rows = []
    for _ in range(n):
        town = rng.choice([1, 1, 1, 1, 1, 1, 2, 2, 3, rng.randrange(4, 30), None])
        a, b = rng.choice("xyz") if rng.random() < 0.9 else None, rng.choice(["x", "a", ""])
        score = 500 + 30 * (town or 0) / 10 + 50 * (a == "x") + rng.gauss(0, 40)
        rows.append((town, a, b, score if rng.random() < 0.9 else None))
    return rows


def test_group_effects_match_a_dense_solver(spark):
    rows = candidates(800)
    used = [r for r in rows if r[0] is not None and r[3] is not None]
    names = sorted({("town", r[0]) for r in used}) + sorted({(k, r[k]) for r in used for k in (1, 2)}, key=str)
    x = np.array([[1.0] + [float(r[0] == v if k == "town" else r[k] == v) for k, v in names] for r in used])
    y = np.array([r[3] for r in used])
    exact = np.linalg.solve(x.T @ x + np.diag([0.0] + [20.0] * len(names)), x.T @ y)[1:]
    df = spark.createDataFrame(rows, "town long, a string, b string, score double")
    found = {r.town: r for r in comparisons.group_effects(df, "town", "score", ["a", "b"]).collect()}
    assert set(found) == {v for k, v in names if k == "town"}
    for (k, v), effect in zip(names, exact):
        if k == "town":
            assert found[v].effect == pytest.approx(effect, abs=1e-8)
            assert found[v].rows == sum(r[0] == v for r in used)
    assert abs(sum(r.effect for r in found.values())) < 1e-7


def test_group_effects_of_no_rows(spark):
    none = spark.createDataFrame([(None, "x", 1.0), (1, "x", None)], "town long, a string, score double")
    assert comparisons.group_effects(none, "town", "score", ["a"]).count() == 0


def test_trend_matches_a_loop_over_profiles(spark):
    rng = random.Random(5)
    rows = [(rng.choice([2021, 2022, 2023, None]), rng.choice(["a", "b", "c", None]), rng.choice([None, 1.0, 400.0, 700.0]), None)
            for _ in range(300)] + [(2020, "only here", 5.0, None), (2019, "a", None, None)]
    standard = [r for r in rows if r[0] == 2023 and r[1] != "c"]
    kinds = "year long, kind string, score double, none double"
    found = {(r.year, r.score_column): r for r in comparisons.adjusted_trend(
        spark.createDataFrame(rows, kinds), spark.createDataFrame(standard, kinds), "year", ["kind"], ["score", "none"]).collect()}
    assert set(found) == {(y, c) for y in range(2019, 2024) for c in ("score", "none")}
    for year in range(2019, 2024):
        mine, r = [x for x in rows if x[0] == year and x[2] is not None], found[year, "score"]
        top = bottom = 0
        for kind in {x[1] for x in mine}:
            scores, w = [x[2] for x in mine if x[1] == kind], sum(x[1] == kind and x[2] is not None for x in standard)
            top, bottom = top + w * sum(scores) / len(scores), bottom + w
        assert r.scores == len(mine)
        assert r.mean_score == (pytest.approx(sum(x[2] for x in mine) / len(mine)) if mine else None)
        assert r.adjusted_mean == (pytest.approx(top / bottom) if bottom else None)
        assert r.covered_share == pytest.approx(bottom / sum(x[2] is not None for x in standard))
        assert (found[year, "none"].scores, found[year, "none"].adjusted_mean, found[year, "none"].covered_share) == (0, None, None)
