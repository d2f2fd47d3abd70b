import random

import numpy as np
import pytest

from lakeforge.llm import near_duplicates
from lakeforge.llm.components import connected_components
from lakeforge.llm.signature_tree import Links, similar_sets


def joined(n, pairs):
    links = Links(n)
    for a, b in pairs:
        links.join(a, b)
    return [links.find(k) for k in range(n)]


def all_pairs(sets):
    return [(i, j) for i in range(len(sets)) for j in range(i)
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]


def test_signature_tree_equals_all_pairs():
    rng = np.random.default_rng(0)
    for _ in range(40):
        bases = [rng.choice(10**6, rng.integers(1, 60), replace=False) for _ in range(5)]
        sets = []
        for _ in range(int(rng.integers(2, 120))):
            base = bases[rng.integers(5)]
            part = base[rng.random(len(base)) > rng.choice([0, 0.05, 0.1, 0.3])]
            sets.append(np.unique(np.concatenate((part, rng.integers(10**6, 10**7, rng.integers(1, 6))))))
        labels = [int(k) if rng.random() < 0.1 else -1 - i for i, k in enumerate(rng.integers(0, 3, len(sets)))]
        known = [(i, labels.index(x)) for i, x in enumerate(labels)]
        expected = joined(len(sets), all_pairs([set(s.tolist()) for s in sets]) + known)
        assert joined(len(sets), similar_sets(sets, 80, labels) + known) == expected


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    got = connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()
    expected = {**{i: 0 for i in range(1, 41)}, **{k: 100 for k in range(101, 160)}, 201: 200}
    assert {r.node: r.component for r in got} == expected


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def corpus():
    """Made-up documents: unrelated ones, exact and near copies, short and odd rows."""
    rng = random.Random(6)
    texts = [None, "", " \t\n", "one two", "One  TWO", "one two three", "a b c d e", "A B C D E"]
    for _ in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([8, 40, 120, 400]))]
        texts += [edited(rng, base, c) for c in rng.choices([0, 0, 1, 2, 3, 5, 9], k=12)]
    passage = " ".join(f"p{k}" for k in range(40))
    texts += [passage + " " + " ".join(f"u{rng.randrange(10**6)}" for _ in range(30)) for _ in range(40)]
    rng.shuffle(texts)
    return texts


def expected_groups(texts):
    sets = []
    for t in texts:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    return [len(s) for s in sets], joined(len(sets), all_pairs(sets))


@pytest.mark.parametrize("block_weight", [near_duplicates.BLOCK_WEIGHT, 700])
def test_groups_equal_all_pairs(spark, monkeypatch, block_weight):
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", block_weight)
    texts = corpus()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.group_documents(docs).collect()}
    sizes, groups = expected_groups(texts)
    assert got == {i: (sizes[i], groups[i]) for i in range(len(texts))}


def test_repeated_rows_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(5, "x y z"), (5, "x y z"), (None, "x y z"), (None, "q"), (2, None)],
                                 "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates.group_documents(docs).collect())
    assert got == [(0, 0), (0, 5), (2, 2), (5, 5), (5, 5)]
    assert near_duplicates.group_documents(docs.limit(0)).count() == 0


def test_only_true_copies_go(spark):
    """Ids that repeat or are missing; the texts are made up for the test."""
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(3, a), (5, a), (5, b), (7, c), (7, d), (7, d), (None, d), (None, "only here"), (None, "only here"),
            (10, "ten nine"), (9, "ten nine"), (11, None), (12, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.text)) for r in near_duplicates.keep_first(docs).collect())
    assert got == sorted((str(i), str(t)) for i, t in [
        (3, a), (5, b), (7, c), (7, d), (None, "only here"), (9, "ten nine"), (11, None), (12, "")])
