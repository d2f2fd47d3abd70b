import random
import re

import pyarrow as pa

from lakeforge.llm import words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_words_match_a_regular_expression(monkeypatch):
    monkeypatch.setattr(words, "SEGMENT_BYTES", 64)
    rng = random.Random(3)
    texts = ["".join(rng.choices("aBé \n\t\v€\u0085", k=rng.randrange(60))) for _ in range(2000)]
    texts += [None, "", " ", "x" * 500, "one", None]
    found = words.find_words(pa.array(texts, pa.string())[3:])
    seen = {}
    for i, text in enumerate(texts[3:]):
        a, b = found.offsets[i], found.offsets[i + 1]
        spelled = [bytes(found.data[s:e]).decode() for s, e in zip(found.starts[a:b], found.ends[a:b])]
        assert spelled == WORD.findall(text or "")
        for word, value in zip(spelled, found.hashes[a:b]):
            assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


def test_lower_case_joins_only_ascii_letters():
    found = words.find_words(pa.array(["Ab aB É é"]), lower=True).hashes
    assert found[0] == found[1] and found[2] != found[3]


def test_windows_stay_inside_a_text_and_keep_order():
    found = words.find_words(pa.array(["a b c", "a b", "b a c", "a b c"]))
    hashes, first = words.windows(found, 3)
    assert list(first) == [0, 5, 8]
    assert hashes[0] == hashes[2] != hashes[1]


def test_slices_keep_every_row(monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 10)
    batch = pa.RecordBatch.from_pydict({"n": [1, 2, 3, 4], "text": ["x" * 50, None, "ab", "cdefghijk"]})
    parts = list(words.slices(iter([batch]), "text"))
    assert [n for p in parts for n in p.column("n").to_pylist()] == [1, 2, 3, 4]
    assert parts[0].num_rows == 1
