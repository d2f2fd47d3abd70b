import random

import pytest
from pyspark.sql import functions as F

from lakeforge.llm import spelling_variants


def is_near(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def by_hand(words, times):
    found = {}
    for w, n in words.items():
        near = sorted((-words[o], o.encode(), o) for o in words if is_near(w, o))
        form = near[0][2] if near and -near[0][0] >= times * n else None
        found[w] = [w, form, None, n, len(near), words[form] if form else None]
    for w, row in found.items():
        root = w
        while found[root][1]:
            root = found[root][1]
        row[2] = root
    return {w: tuple(row) for w, row in found.items()}


def vocabulary():
    """Made-up words within few edits of each other, with chains of ever more frequent forms."""
    rng = random.Random(3)
    words = {"x" * 6000: 900, "x" * 5999: 9, "x" * 5999 + "y": 30, "é": 7, "e": 50, "ab": 5, "ba": 5, "😀b": 30}
    for base in ("separate", "accommodate", "élèves", "aaaaaaa"):
        word = base
        for step in range(9):
            words[word] = 3 * 5 ** step if step < 7 else 11
            at, letter = rng.randrange(len(word)), rng.choice("abeé")
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]])
    return words


@pytest.mark.parametrize("symbols", [1, 4, 16])
def test_forms_and_roots(spark, symbols):
    words = vocabulary()
    table = spark.createDataFrame([(w, n, 1) for w, n in words.items()], "word string, n long, code int")
    odd = spark.createDataFrame([(None, 5, 1), ("", 5, 1), ("nothing", None, 1)], table.schema)
    found = spelling_variants.group_variants(table.union(odd), times=5, symbols=symbols).collect()
    assert {r.word: tuple(r) for r in found} == by_hand(words, 5)
    assert len(found) == len(words)


def test_runs_and_counts(spark):
    docs = spark.createDataFrame([("Word-WORD Émile word1",), (None,), ("",), ("wor word",)], "text string")
    runs = docs.select(F.explode(spelling_variants.letter_runs(F.col("text"), 4)).alias("word"))
    assert sorted(r.word for r in runs.collect()) == ["word", "word", "word", "word", "Émile"]
    assert [tuple(r) for r in spelling_variants.count_words(runs, 4, 2).collect()] == [("word", 4)]


def test_empty_table(spark):
    assert spelling_variants.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
