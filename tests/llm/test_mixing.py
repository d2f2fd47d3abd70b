import re

from pyspark.sql import functions as F

from lakeforge.llm import mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def targets_by_hand(sizes, weights, epochs=3):
    """Deal out by weight; fix whoever is above the limit; deal the excess again."""
    total, target, full = sum(sizes.values()), {}, set()
    while True:
        rest = total - sum(epochs * sizes[s] for s in full)
        open_ = [s for s in sizes if s not in full]
        weight = sum(weights[s] for s in open_)
        target = {s: float(epochs * sizes[s]) if s in full else rest * weights[s] / weight for s in sizes}
        above = {s for s in open_ if target[s] > epochs * sizes[s]}
        if not above:
            return target
        full |= above


def corpus(spark):
    rows = [(i, f"text {i} " + "word " * (i % 37), ["b", "a", "a", "a", "a", "a", "a", "a", "é", None][i % 10], 5)
            for i in range(700)]
    rows += [(900, "tiny", "c", 1), (901, None, "d", 1), (902, "", "d", 1)] + [(903, "twice the same", "a", 1)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int"), rows


def measure(docs, seed=1):
    return docs.select("source", mixing.word_count(F.col("text")).alias("size"),
                       mixing.shuffle_key(F.col("doc_id"), F.col("text"), seed).alias("key"))


def test_targets_and_taken_words(spark):
    docs, rows = corpus(spark)
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len(WORD.findall(text or ""))
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    expected = targets_by_hand({s: n for s, n in sizes.items()}, {s: 1 + k % 3 for k, s in enumerate(order)})
    plan = {r.source: r for r in mixing.plan_mix(measure(docs)).collect()}
    assert set(plan) == set(sizes)
    for source, r in plan.items():
        assert r.source_size == sizes[source]
        assert abs(r.target - expected[source]) < 1e-6
    mixed = mixing.mix_documents(docs, measure(docs), seed=1)
    assert mixed.columns == docs.columns
    taken, by_doc = {}, {}
    for r in mixed.collect():
        n = len(WORD.findall(r.text))
        taken[r.source] = taken.get(r.source, 0) + n
        by_doc[r.doc_id] = by_doc.get(r.doc_id, 0) + n
    for source, target in expected.items():
        assert abs(taken.get(source, 0) - target) <= 2
    for i, text, _, _ in rows:
        assert by_doc.get(i, 0) <= 3 * len(WORD.findall(text or "")) * (2 if i == 903 else 1)


def test_a_text_taken_in_part_keeps_its_line_breaks(spark):
    texts = {i: "\n  one\ttwo  three\r\n\nfour\n" * 5 for i in range(3)}
    docs = spark.createDataFrame([(i, t, "abc"[i]) for i, t in texts.items()], "doc_id long, text string, source string")
    mixed = [(r.doc_id, r.text) for r in mixing.mix_documents(docs, measure(docs), seed=1).collect()]
    assert any(t != texts[i] for i, t in mixed)
    assert all(texts[i].startswith(t) for i, t in mixed)


def test_columns_of_any_name_stay(spark):
    docs, _ = corpus(spark)
    names = ["part", "cut", "repeats", "target", "source_size", "plan_source", "key", "bucket"]
    more = docs.withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    mixed = mixing.mix_documents(more, measure(docs), seed=1)
    assert mixed.columns == more.columns
    plain = sorted(str(r) for r in mixing.mix_documents(docs, measure(docs), seed=1).collect())
    rows = mixed.collect()
    assert all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)
    assert sorted(str(r) for r in mixed.select(docs.columns).collect()) == plain


def test_runs_agree_and_seeds_differ(spark):
    docs, _ = corpus(spark)

    def ids(seed):
        return sorted(str(r) for r in mixing.mix_documents(docs, measure(docs, seed), seed=seed).collect())

    assert ids(1) == ids(1) != ids(2)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_documents(docs, measure(docs), seed=1).count() == 0


def test_main_path_has_no_python(spark):
    docs, _ = corpus(spark)
    plan = mixing.mix_documents(docs, measure(docs), seed=1)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
