import random

import numpy as np

from lakeforge.plans import items

KEY = "ABCDEABCDE"


def sheets(rng, n):
    """Made-up answer sheets: able and weak candidates, unposed items, blanks, double marks and short sheets."""
    rows = []
    for p in range(n):
        skill = rng.random()
        sheet = "".join(k if rng.random() < skill + 0.05 * i - 0.2 else rng.choice("ABCDE.*") for i, k in enumerate(KEY))
        sheet = "99" + sheet[2:] if p % 3 else sheet[:2] + "999" + sheet[5:]
        rows.append((1 if p % 4 else 2, sheet[:8] if p % 11 == 0 else sheet, KEY))
    return rows + [(1, None, KEY), (None, KEY, KEY), (3, "9999", KEY), (3, "", KEY), (4, "AAAA", "AAAA"), (4, "a.*B9", "AAA")]


def outcomes(sheet, key):
    return {i: (a, a == k and a not in ".*") for i, (a, k) in enumerate(zip(sheet, key), 1) if a != "9"}


def table(spark, rows):
    return items.answer_sheets(spark.createDataFrame(rows, "CO_PROVA_MT long, TX_RESPOSTAS_MT string, TX_GABARITO_MT string"), ["MT"])


def test_statistics_match_a_loop_over_sheets(spark):
    rows = sheets(random.Random(1), 300)
    expected = {}
    for booklet, sheet, key in rows:
        if None not in (booklet, sheet, key):
            marks = outcomes(sheet, key)
            total = sum(right for _, right in marks.values())
            for i, (a, right) in marks.items():
                expected.setdefault((booklet, i), []).append((a, int(right), total - right))
    found = items.item_statistics(table(spark, rows)).collect()
    assert {(r.booklet, r["item"]) for r in found} == set(expected)
    for r in found:
        marks, right, rest = zip(*expected[r.booklet, r["item"]])
        assert (r.subject, r.answers, r.blanks, r.double_marks, r.correct) == ("MT", len(marks), marks.count("."), marks.count("*"), sum(right))
        assert abs(r.correct_share - sum(right) / len(right)) < 1e-12
        if len(set(right)) == 1 or len(set(rest)) == 1:
            assert r.discrimination is None
        else:
            assert abs(r.discrimination - np.corrcoef(right, rest)[0, 1]) < 1e-9


def test_bias_matches_a_loop_over_equally_strong_sheets(spark):
    rng = random.Random(3)
    rows = [("M" if rng.random() < 0.5 else rng.choice(["F", "F", "F", "m", None]), *r) for r in sheets(rng, 300)]
    tables = {}
    for sex, booklet, sheet, key in rows:
        if sex in ("M", "F") and None not in (booklet, sheet, key):
            marks = outcomes(sheet, key)
            total = sum(right for _, right in marks.values())
            for i, (_, right) in marks.items():
                cell = tables.setdefault((booklet, i), {}).setdefault(total, [0, 0, 0, 0])
                cell[2 * (sex == "F") + (not right)] += 1
    answers = items.answer_sheets(spark.createDataFrame(
        rows, "sex string, CO_PROVA_MT long, TX_RESPOSTAS_MT string, TX_GABARITO_MT string"), ["MT"], keep=["sex"])
    found = {(r.booklet, r["item"]): r for r in items.item_bias(answers, "sex", "M", "F").collect()}
    swapped = {(r.booklet, r["item"]): r for r in items.item_bias(answers, "sex", "F", "M").collect()}
    assert set(found) == set(tables)
    for name, r in found.items():
        cells = tables[name].values()
        up, down = sum(a * d / (a + b + c + d) for a, b, c, d in cells), sum(b * c / (a + b + c + d) for a, b, c, d in cells)
        assert (r.answers_first, r.answers_second) == (sum(c[0] + c[1] for c in cells), sum(c[2] + c[3] for c in cells))
        assert r.odds_ratio is None if down == 0 else abs(r.odds_ratio - up / down) < 1e-9
        if up and down:
            assert abs(swapped[name].odds_ratio * r.odds_ratio - 1) < 1e-9


def dense_difficulties(answers):
    """Minimise over all abilities and difficulties at once; ``answers`` is 1, 0 or NaN by sheet and item."""
    n, m = answers.shape
    posed, x = ~np.isnan(answers), np.zeros(n + m)
    for _ in range(60):
        chance = posed / (1 + np.exp(x[n:] - x[:n, None]))
        miss, w = np.where(posed, answers, 0) - chance, chance * (1 - chance)
        slope = x + np.concatenate([-miss.sum(axis=1), miss.sum(axis=0)])
        curvature = np.block([[np.diag(w.sum(axis=1)), -w], [-w.T, np.diag(w.sum(axis=0))]]) + np.eye(n + m)
        x = x - np.linalg.solve(curvature, slope)
    return x[n:]


def test_difficulties_match_a_dense_solver(spark):
    rows = sheets(random.Random(2), 240)
    split = [(5, "AB99" if p % 2 else "99CC", "ABCD") for p in range(60)]  # two halves without a common item
    answers = table(spark, rows + split)
    found = {(r.booklet, r["item"]): r.difficulty for r in items.fit_difficulties(answers, items.item_statistics(answers)).collect()}
    for booklet in (1, 2, 4, 5):
        marks = [outcomes(s, k) for b, s, k in rows + split if b == booklet and s is not None]
        seen = sorted({i for m in marks for i in m})
        dense = dense_difficulties(np.array([[float(m[i][1]) if i in m else np.nan for i in seen] for m in marks]))
        shares = [1 / (1 + np.exp(found[booklet, i])) for i in seen]
        assert np.allclose(shares, 1 / (1 + np.exp(dense)), rtol=1e-5)
    assert not any(booklet == 3 for booklet, _ in found)


def test_no_sheets(spark):
    answers = table(spark, [(1, None, KEY)])
    assert items.fit_difficulties(answers, items.item_statistics(answers)).count() == 0
