import re
from itertools import permutations

from pyspark.sql import functions as F

from lakeforge.llm import filter_audit, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fails(text, smaller):
    words = WORD.findall(text)
    return {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": text in smaller}


def by_hand(docs, labels):
    parts = {}
    for doc_id, text, source in docs:
        smaller = {t or "" for i, t, _ in docs if i < doc_id}
        parts.setdefault(source or "", []).append((doc_id, fails(text or "", smaller)))
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    found, shapley = {}, {}
    for part, rows in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [i for i, failed in left if failed[f]]
                left = [r for r in left if not r[1][f]]
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
                found[part, order, step] = (
                    len(left), len(gone), sum(failed[f] for _, failed in rows) - len(gone),
                    sum(failed[f] and sum(failed.values()) == 1 for _, failed in rows),
                    len(good.intersection(gone)), len(toxic.intersection(gone)))
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def corpus():
    plain = " ".join(f"word{k}" for k in range(60))
    texts = [None, "", " ", plain, plain + " x", plain, plain.upper(), "same " * 80, "same " * 80, plain + " 100%", "É " * 70,
             plain + " " + "A" * 400, "short # SHOUT", "short # SHOUT", "a " * 51 + plain, None, "\x0b".join(map(str, range(50)))]
    docs = [(i, t, ["big", "big", None, "", "small"][i % 5]) for i, t in enumerate(texts * 3)]
    labels = [(i, i % 2, i % 3 == 0 and 1 or None) for i in range(0, 60, 2)] + [(3, None, 1)]
    return docs, labels


def test_all_orders(spark, tmp_path):
    docs, labels = corpus()
    spark.createDataFrame(docs, "doc_id long, text string, source string").withColumns(
        {"mask": F.lit("clash"), "part": F.lit("clash"), "good": F.lit(7)}).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = queries.filter_order_audit(spark, str(tmp_path)).collect()
    expected = by_hand(docs, labels)
    assert len(found) == len(expected) == 3 * 600
    for part, order, step, *counts in found:
        assert tuple(counts) == expected[part, order, step]


def test_wide_counts_do_not_run_over(spark):
    """Counts whose sum is near the largest long stay apart."""
    half = (1 << 61) - 1
    counts = spark.createDataFrame([("p", 1, half, half, 0), ("p", 3, half, 0, half)],
                                   "part string, mask int, n long, n_good long, n_toxic long")
    rows = {(r.filter_order, r.step): r for r in filter_audit.audit_orders(counts, "XY").collect()}
    assert (rows["XY", 1].removed, rows["XY", 1].good_lost, rows["XY", 2].removed) == (2 * half, half, 0)
    assert (rows["YX", 1].removed, rows["YX", 2].removed, rows["YX", 2].kept) == (half, half, 0)
    assert (rows["XY", 2].redundant, rows["XY", 1].shapley) == (half, 3 * half)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    schema = "doc_id long, text string, source string"
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "a", "s"), (1, "a", "s"), (None, "a", "s"), (None, "b", None)], schema)
    none = {"A": F.lit(False)}
    found = {(r.part, r.mask): (r.n, r.n_good, r.n_toxic) for r in filter_audit.count_failures(docs, labels, none).collect()}
    assert found == {("s", 0): (1, 1, 1), ("s", 2): (2, 1, 1), ("", 0): (1, 0, 0)}
    assert filter_audit.audit_orders(filter_audit.count_failures(docs.limit(0), labels, none), "AE").count() == 0
