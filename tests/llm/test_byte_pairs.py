import base64
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from lakeforge.llm import byte_pairs, tokenizer


def vocabulary():
    """All bytes and the merges of a few made-up words, in the order of their length."""
    found = {}
    for word in (" the", "ther", "aaaa", "été", " é", "ing ", "abcabc", "!!!", "12"):
        raw = word.encode()
        for n in range(2, len(raw) + 1):
            found.update({raw[i:i + n]: n for i in range(len(raw) - n + 1)})
    longer = sorted(found, key=lambda t: (found[t], t))
    return {t: k for k, t in enumerate([bytes([i]) for i in range(256)] + longer)}


def texts():
    rng = random.Random(9)
    parts = ["the", "aaa", "a", " ", "é", "\n", "'s", "'x", "12", "!", "abc", "ing", " ", "日"]
    found = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(300)]
    found += ["".join(rng.choices("theraéngbc", k=n)) for n in range(20, 120)]
    return found + [None, "", " ", "a" * 700, "don't we'll", "<|endoftext|>", "  two  blanks  ", "the" * 50_000]


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_equals_a_reference_encoder(spark, tmp_path, packed):
    ranks, given = vocabulary(), texts()
    (tmp_path / "ranks").write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % k for t, k in ranks.items()))
    known = tiktoken.Encoding("test", pat_str=tokenizer.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(given)], "doc_id int, text string, ids string, decoded int")
    coded = byte_pairs.encode(docs, str(tmp_path / "ranks"), packed=packed)
    assert coded.columns == ["doc_id", "decoded", "ids"]
    rows = byte_pairs.decode(coded, str(tmp_path / "ranks")).collect()
    assert len(rows) == len(given)
    for r in rows:
        text = given[r.doc_id] or ""
        expected = known.encode_ordinary(text)
        assert (bytes(r.ids) if packed else r.ids) == (b"".join(i.to_bytes(4, "little") for i in expected) if packed else expected)
        assert bytes(r.decoded).decode() == text
    assert byte_pairs.encode(docs.limit(0), str(tmp_path / "ranks")).count() == 0
    assert byte_pairs.decode(coded.withColumn("ids", F.lit(None).cast(coded.schema["ids"].dataType)), str(tmp_path / "ranks")).filter(
        "decoded IS NOT NULL").count() == 0


def test_memory_of_words_may_run_full(monkeypatch):
    monkeypatch.setattr(byte_pairs, "KNOWN_WORDS", 20)
    ranks = vocabulary()
    known = tiktoken.Encoding("test", pat_str=tokenizer.PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder = byte_pairs.BytePairs(ranks)
    for text in filter(None, texts()[:300]):
        assert coder.encode([text]) == [b"".join(i.to_bytes(4, "little") for i in known.encode_ordinary(text))]
