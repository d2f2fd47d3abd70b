import re
from collections import Counter

import numpy as np
import pyarrow as pa

from lakeforge.llm import quality_classifier, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made up for the tests: prose, odd rows, symbol clutter, shouting and stuttering.
PROSE = "The quiet river runs past the old mill and turns toward the sea before night falls on the town."
TEXTS = [None, "", " \n ", PROSE, PROSE + "\n" + PROSE, "a b c d e a b c d e f", "$$$ buy*** now### " * 9,
         "BUY THIS NOW AND CALL US TODAY FOR MORE OF IT", "ha ha ha ha ha ha ha ha ha ha ha ha",
         "same line\nsame line\n same line\n\n\nother", PROSE]


def by_hand(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count, inside = Counter(runs), set()
    for i, run in enumerate(runs):
        if count[run] > 1:
            inside.update(range(i, i + 5))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside))


def test_facts_and_verdicts(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)] + [(None, PROSE, 1)],
                                 "doc_id long, text string, n_words int")
    rows = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for i, text in enumerate(TEXTS):
        assert tuple(rows[i][f] for f in quality_rules.FACTS) == by_hand(text)
    kept = {i for i, r in rows.items() if r.rejected_by is None}
    assert kept == {3, 9, 10, None}


def test_order_of_rules_does_not_change_what_is_kept():
    facts = quality_rules.TextFacts(pa.array(TEXTS, pa.string()))
    rules = list(quality_rules.DEFAULT_RULES)
    kept = quality_rules.first_rejections(facts, rules) < 0
    for turn in range(1, len(rules)):
        again = quality_rules.first_rejections(facts, rules[turn:] + rules[:turn]) < 0
        assert (again == kept).all()


def test_rules_that_reject_more_per_second_go_first(spark):
    rules = [quality_rules.Rule("never", lambda t: t.n_words < 0),
             quality_rules.Rule("always", lambda t: t.n_words >= 0)]
    docs = spark.createDataFrame([(PROSE,)] * 5, "text string")
    assert [r.name for r in quality_rules.order_rules(docs, rules)] == ["always", "never"]


def test_rules_on_an_empty_table(spark):
    assert quality_rules.judge(spark.createDataFrame([], "doc_id string, text string")).count() == 0


def graded_corpus(n, seed):
    """Made-up ratings: a spiteful word gives grade 0, clutter gives grade 1."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        grade = int(rng.integers(0, 3))
        words = [f"w{k}" for k in rng.integers(0, 500, 40)]
        if grade == 0:
            words[int(rng.integers(0, 40))] = "vile"
        if grade == 1:
            words = [w + "$$$" for w in words]
        rows.append((i, " ".join(words), grade))
    return rows


def test_classifier_on_held_out_texts(spark):
    schema = "doc_id long, text string, grade int"
    seen = spark.createDataFrame(graded_corpus(600, 1) + [(None, "x", 1), (9001, None, None)], schema)
    model = quality_classifier.train(seen.drop("grade"), seen.select("doc_id", "grade"), 3)
    assert list(model.thresholds) == sorted(model.thresholds)
    fresh = graded_corpus(300, 2)
    got = {r.doc_id: r for r in quality_classifier.rate(spark.createDataFrame(fresh, schema), model, 2).collect()}
    assert np.mean([(got[i].p_wanted >= 0.5) == (g == 2) for i, _, g in fresh]) > 0.97
    mean = [np.mean([got[i].expected_grade for i, _, g in fresh if g == k]) for k in range(3)]
    assert mean[0] < mean[1] < mean[2]


def test_classifier_without_ratings_keeps_everything(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")
    model = quality_classifier.train(docs, spark.createDataFrame([], "doc_id long, grade int"), 3)
    assert all(r.p_wanted > 0.99 for r in quality_classifier.rate(docs, model, 2).collect())
