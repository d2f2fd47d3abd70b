import base64
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeforge.llm import language_model as lm


@pytest.fixture
def rank_file(tmp_path):
    """A vocabulary of single bytes, made for the test."""
    path = tmp_path / "ranks.tiktoken"
    path.write_bytes(b"\n".join(base64.b64encode(bytes([i])) + b" %d" % i for i in range(256)))
    return os.fspath(path)


@pytest.fixture
def model():
    """A tree over 300 ids and a model with random weights throughout."""
    rng = np.random.default_rng(5)
    counts = rng.integers(1, 99, 300) + 0.5
    tree = lm.build_tree(counts)
    rows = rng.normal(0, 0.4, lm.Model(300).rows.shape)
    return lm.Model(300, rows), tree, tree.leaning(counts), counts


def test_windows_score_every_id_once():
    ids = np.arange(200) % 77
    offsets = np.array([0, 0, 1, 100, 100, 200])
    given, goal = lm.cut_windows(ids, offsets, 300)
    assert sorted(goal[goal >= 0]) == list(range(200))
    for row, goals in zip(given, goal):
        for k, g in enumerate(goals[goals >= 0]):
            start = offsets[np.searchsorted(offsets, g, side="right") - 1]
            assert row[lm.CONTEXT + k] == (ids[g - 1] if g > start else 300)


def test_probabilities_of_all_ids_add_up_to_one(model):
    m, tree, leaning, counts = model
    texts = np.concatenate([[7, 250, 31, k] for k in range(300)])
    chance = 10 ** lm.id_log10(m, tree, leaning, texts, np.arange(0, 1201, 4))
    assert abs(chance[3::4].sum() - 1) < 1e-6
    m.nodes[:] = 0
    plain = 10 ** lm.id_log10(m, tree, leaning, np.arange(300), np.array([0, 300]))
    assert np.allclose(plain, counts / counts.sum(), rtol=1e-4)


def test_every_earlier_id_in_reach_counts_and_no_later_one(model):
    m, tree, leaning, _ = model
    ids, offsets = np.random.default_rng(1).integers(0, 300, 60), np.array([0, 60])
    before = lm.id_log10(m, tree, leaning, ids, offsets)
    for at in (28, 35, 50):
        changed = ids.copy()
        changed[at] = (ids[at] + 1) % 300
        after = lm.id_log10(m, tree, leaning, changed, offsets)
        assert np.allclose(before[:at], after[:at], atol=1e-9)
        assert (np.abs(before[at + 1:] - after[at + 1:]) > 1e-9).all()


def test_slopes_match_differences(model):
    m, tree, leaning, _ = model
    rng = np.random.default_rng(0)
    ids, offsets = rng.integers(0, 300, 150), np.array([0, 70, 150])
    given, goal = lm.cut_windows(ids, offsets, m.start)
    rows, slope = lm.slopes(m, tree, leaning, given, ids[goal], goal >= 0)
    picked = [np.flatnonzero(rows == at)[0] for at in
              (0, 40, *(m.begin[k] for k in ("mix", "back")), m.begin["mix"] + 1, m.begin["mix"] + 2,
               m.begin["embed"] + ids[3], m.begin["embed"] + m.start, m.begin["nodes"] + 298)]
    for k in picked:
        loss = []
        for step in (1e-4, -2e-4):
            m.rows[rows[k], 3] += step
            loss.append(-lm.id_log10(m, tree, leaning, ids, offsets).mean() * math.log(10))
        m.rows[rows[k], 3] += 1e-4
        assert abs((loss[0] - loss[1]) / 2e-4 - slope[k, 3]) < 1e-6


def test_learns_which_id_follows_which():
    """Pairs of equally frequent ids: only the id before tells which comes next."""
    rng = np.random.default_rng(2)
    firsts = rng.integers(0, 20, 20000)
    ids = np.stack((firsts, firsts + 20), axis=1).ravel()
    trainer = lm.Trainer(lm.build_tree(np.bincount(ids, minlength=40) + 0.5))
    trainer.learn(ids, np.arange(0, len(ids) + 1, 100))
    trainer.finish()
    chance = lm.id_log10(trainer.model, trainer.tree, trainer.tree.leaning(trainer.counts), ids[:2000], np.array([0, 2000]))
    assert chance[1::2].mean() > math.log10(0.5)


def test_scores(spark, rank_file, monkeypatch):
    monkeypatch.setattr(lm, "COMMON_WORDS", 20)
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["ab", "Abab", "cd", "x" + str(rng.randrange(99))]) for _ in range(80))
             for _ in range(150)] + [None, "", "ab", "ab"]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    got = {r.doc_id: r for r in lm.score_documents(docs, F.col("doc_id") % 5 == 1, rank_file).collect()}
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for t in texts]
    count = Counter(w for i, ws in enumerate(words) if i % 5 != 1 for w in ws)
    total = sum(count.values())
    for i, ws in enumerate(words):
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in ws)
        assert abs(got[i].base_score - base) < 1e-6
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(w in count for w in ws), total)
    assert got[150].score == got[151].score < 0 and abs(got[152].score - got[153].score) < 1e-9
    letters = Counter("".join(t or "" for i, t in enumerate(texts) if i % 5 != 1))
    held = [i for i in range(150) if i % 5 == 1]
    every = sum(letters.values()) + sum(i % 5 != 1 for i in range(len(texts)))
    plain = sum(math.log10(letters[c] / every) for i in held for c in texts[i])
    assert sum(got[i].score for i in held) > plain


def test_training_texts_may_lie_in_any_partition(spark, rank_file):
    """The start model is the same when the first partitions hold none of the training texts."""
    rows = [(i, "abab cd " * (5 + i % 7)) for i in range(60)]
    first = spark.createDataFrame([(1, "held")] * 2, "doc_id long, text string").repartition(2)
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    scores = [{r.doc_id: r.score for r in lm.score_documents(d, F.col("text") == "held", rank_file).collect()}
              for d in (docs, first.union(docs))]
    assert all(abs(scores[0][i] - scores[1][i]) < 1e-4 for i in scores[0] if i != 1)


def test_no_rows(spark, rank_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lm.score_documents(docs, F.lit(False), rank_file).count() == 0
