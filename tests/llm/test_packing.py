import base64
import os

import numpy as np
import pytest

from lakeforge.llm import packing
from lakeforge.llm.tokenizer import encoding, read_rank_file


def test_room_tree_equals_a_scan():
    rng = np.random.default_rng(4)
    tree, rooms = packing.RoomTree(50), []
    for _ in range(600):
        if rooms and rng.random() < 0.4:
            tree.add(rooms.pop(int(rng.integers(len(rooms)))), -1)
        else:
            rooms.append(int(rng.integers(0, 51)))
            tree.add(rooms[-1], 1)
        ask = int(rng.integers(0, 51))
        assert tree.least_at_or_above(ask) == min((r for r in rooms if r >= ask), default=None)


def test_best_fit_decreasing_equals_a_scan_over_rows():
    lengths = np.random.default_rng(5).integers(1, 65, 300).tolist()
    rows = packing.best_fit_decreasing(lengths, 64)
    assert sorted(i for r in rows for i in r) == list(range(300))
    free = []
    for n in sorted(lengths, reverse=True):
        fits = [f for f in free if f >= n]
        if fits:
            free[free.index(min(fits))] -= n
        else:
            free.append(64 - n)
    assert sorted(free) == sorted(64 - sum(lengths[i] for i in r) for r in rows)


@pytest.fixture
def rank_file(tmp_path):
    """A small vocabulary made up for the test: all bytes and a few longer tokens."""
    tokens = [bytes([i]) for i in range(256)] + [b"th", b"the", b" the", b"ab"]
    path = tmp_path / "ranks.tiktoken"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    return os.fspath(path)


def test_documents_come_back_whole(spark, rank_file):
    texts = {1: "the cat and the hat", 2: "", 3: None, 4: "é" * 40 + " the", 5: "a", 6: "<|endoftext|> ab" * 9}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, ids int")
    rows = packing.pack_documents(docs, rank_file, row_tokens=16).collect()
    parts = {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.n_tokens == r.cumulative_lengths[-1] <= 16
        assert r.position_resets == r.cumulative_lengths[:-1]
        for k, (doc, at) in enumerate(zip(r.doc_ids, r.doc_offsets)):
            parts[doc, at] = ids[r.cumulative_lengths[k]:r.cumulative_lengths[k + 1]]
    known = encoding(read_rank_file(rank_file))
    back = {}
    for doc, at in sorted(parts):
        back.setdefault(doc, []).extend(parts[doc, at].tolist())
    assert {d: known.decode(ids) for d, ids in back.items()} == {d: t for d, t in texts.items() if t}
    assert packing.pack_documents(docs.limit(0), rank_file).count() == 0


def test_written_rows_are_read_back(spark, rank_file, tmp_path):
    docs = spark.createDataFrame([(i, "the cat " * i) for i in range(40)], "doc_id long, text string").repartition(3)
    packed, folder = packing.pack_documents(docs, rank_file, row_tokens=16), os.fspath(tmp_path / "packed")
    packing.write_packed(packed, folder)
    back = spark.read.parquet(folder)
    assert back.columns == packed.columns
    assert sorted(map(str, back.collect())) == sorted(map(str, packed.collect()))
    assert sum(len(r.ids) for r in back.collect()) == 4 * sum(r.n_tokens for r in back.collect()) > 0
