import random
from itertools import combinations

import pyarrow as pa
import pytest

from lakeforge.plans.copying import _band_keys, similar_pairs, wrong_answers


def test_wrong_answers_name_item_and_choice(spark):
    # Made-up sheets: an item not posed, a blank, a double mark, a short key, and missing parts.
    rows = [("AB9.*CE", 7, "ABBBBBB"), ("CCC", 8, "AC"), ("AB", None, "BB"), (None, 7, "AB"), ("AB", 7, None), ("", 7, "AB")]
    df = spark.createDataFrame(rows, "TX_RESPOSTAS_MT string, CO_PROVA_MT long, TX_GABARITO_MT string")
    assert [r[0] for r in df.select(wrong_answers(["MT"])).collect()] == [["MT:7:6:C", "MT:7:7:E"], ["MT:8:1:C"], [], [], [], []]


def test_pairs_match_a_comparison_of_all(spark):
    rng = random.Random(9)
    rows = []
    for k in range(200):
        items = rng.sample(range(400), rng.randrange(15, 120))
        for copy in range(rng.choice([1, 1, 2, 5])):
            kept = [x for x in items if rng.random() < 1 - 0.06 * copy] + rng.sample(range(400, 500), copy)
            rows.append((len(rows), rng.choice([1, 1, 1, 2, None]), [f"MT:{x}" for x in kept]))
    rows += [(900 + k, 3, rows[0][2]) for k in range(2)] + [(950, 1, []), (951, 1, [])]
    exact = {}
    for (a, town, x), (b, other, y) in combinations(rows, 2):
        shared = len(set(x) & set(y))
        if town is not None and town == other and shared >= 20 and shared >= 0.8 * len(set(x) | set(y)):
            exact[a, b] = (shared, shared / len(set(x) | set(y)))
    df = spark.createDataFrame(rows, "id long, place long, items array<string>")
    found = {(r[0], r[1]): (r[2], r[3]) for r in similar_pairs(df).collect()}
    assert len(exact) > 30
    assert set(found) <= set(exact) and len(found) >= 0.99 * len(exact)
    assert all(found[pair] == pytest.approx(exact[pair]) for pair in found)
    assert similar_pairs(df.limit(0)).count() == 0


def test_a_key_brings_only_sets_of_one_place_together():
    sets = pa.record_batch({"id": [1, 2, 3], "place": [7, 7, 8], "hashes": [[5, 6, 9]] * 3})
    keys = {}
    for batch in _band_keys(iter([sets])):
        for row in batch.to_pylist():
            keys.setdefault(row["key"], set()).add(row["id"])
    assert sorted(map(sorted, keys.values())) == [[1, 2]] * 32 + [[3]] * 32
