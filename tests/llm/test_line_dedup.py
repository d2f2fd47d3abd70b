import hashlib

import pytest

from lakeforge.llm import line_dedup, queries

SCHEMA = "doc_id long, text string, keep string"
ODD = [None, "", "\n", " \n\t\n", "Shared line", " shared LINE\r\n\nother", "\x0bshared line\f\nSHARED LINE\nown", "ÀB\nàb",
       "\n".join(f"line {k % 700}" for k in range(1500)) + "\nshared line", "a\n" * 130 + "shared line\n" + "a\n" * 70]


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))


def by_hand(rows, min_docs, keep_first=False):
    """Kept lines of every row; rows with the same id and text are one document."""
    documents, places = {(i, t): (t or "").split("\n") for i, t, _ in rows}, {}
    for doc in sorted(documents, key=lambda d: (d[0] is not None, d[0] or 0)):
        for at, line in enumerate(documents[doc]):
            if key(line):
                places.setdefault(key(line), []).append((doc, at))
    gone = set()
    for found in places.values():
        if len({doc for doc, _ in found}) >= min_docs:
            gone |= set(found[1 if keep_first else 0:])
    return {d: [line for at, line in enumerate(lines) if (d, at) not in gone] for d, lines in documents.items()}


def corpus():
    rows = [(i, text, "clash") for i, text in enumerate(ODD)]
    rows += [(100 + i, f"own {i}\nshared line\nrare {i % 40}", "clash") for i in range(120)]
    return rows + [(None, "shared line\nwithout id", "clash"), (7, "another text with a known id\nrare 3", "clash")] + rows[4:7] * 2


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines_go(spark, keep_first):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = by_hand(rows, 4, keep_first)
    joined = line_dedup.with_bitmaps(docs, line_dedup.drop_bitmaps(docs, 4, keep_first))
    found = joined.select("doc_id", "text", line_dedup.kept_lines(joined.text, joined.keep).alias("kept")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.kept == expected[r.doc_id, r.text]


def test_digests(spark, tmp_path):
    rows = [r for r in corpus()[:130] if r[0] is not None]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    expected = by_hand(rows, 10)
    found = {r.doc_id: r for r in queries.deduplicated_lines(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        kept, lines = expected[doc_id, text], (text or "").split("\n")
        assert (found[doc_id].n_lines, found[doc_id].n_dropped) == (len(lines), len(lines) - len(kept))
        assert found[doc_id].kept_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_empty_table_and_plan(spark):
    docs = spark.createDataFrame([], SCHEMA)
    bitmaps = line_dedup.drop_bitmaps(docs)
    assert bitmaps.count() == 0
    assert line_dedup.with_bitmaps(docs, bitmaps).count() == 0
    plan = line_dedup.line_keys(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
