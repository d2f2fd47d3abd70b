"""Byte-level BPE encoding and decoding of whole tables.

A text is split into words by a pattern. A word starts as its single bytes; the
neighbouring pair that is the token of the lowest rank is merged, leftmost first, until
no pair is a token. Each task folds these merges over the bytes of many different words
at once, as rows of a matrix, and keeps the ids of the words it has met. A word is
folded again only after that memory was full and emptied. No text is shuffled, and
nothing depends on the number of different words. Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lakeforge.llm.tokenizer import PATTERN, read_rank_file, tokens_by_id
from lakeforge.llm.words import slices

KNOWN_WORDS = 1 << 18
LONG = 48
CELLS = 1 << 18
DECODED_ROWS = 200
NONE = np.int64(1 << 40)
_WORD = regex.compile(PATTERN)


class BytePairs:
    """One vocabulary; ``ranks`` must hold all single bytes. A token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {ranks[token[:k]] << 32 | ranks[token[k:]]: rank for token, rank in ranks.items()
                 for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks}
        self._pairs = np.array(sorted(pairs), dtype=np.int64)
        self._ranks = np.array([pairs[p] for p in self._pairs.tolist()] + [NONE], dtype=np.int64)
        self._pairs = np.append(self._pairs, np.iinfo(np.int64).max)
        self._known: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the tokens that pairs of tokens make; NONE for others."""
        pair = left << 32 | right
        at = np.searchsorted(self._pairs, pair)
        return np.where(self._pairs[at] == pair, self._ranks[at], NONE)

    def _fold(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge the tokens on every row; gives the rows that are done, and their tokens, as they finish."""
        rows = np.arange(len(tokens))
        ranks = self._rank(tokens[:, :-1], tokens[:, 1:])
        while len(rows):
            place = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), dtype=np.int64)
            least = ranks[np.arange(len(rows)), place] if ranks.shape[1] else np.full(len(rows), NONE)
            done = least == NONE
            if done.any():
                yield rows[done], tokens[done]
                rows, tokens, ranks, place, least = (x[~done] for x in (rows, tokens, ranks, place, least))
            if not len(rows):
                return
            each, column = np.arange(len(rows)), np.arange(tokens.shape[1] - 1)
            later = column > place[:, None]
            tokens = np.where(later, tokens[:, 1:], tokens[:, :-1])
            tokens[each, place] = least
            ranks = np.where(later[:, :-1], ranks[:, 1:], ranks[:, :-1]) if len(column) > 1 else ranks[:, :0]
            if ranks.shape[1]:
                some = place < ranks.shape[1]
                ranks[each[some], place[some]] = self._rank(least[some], tokens[each[some], place[some] + 1])
                some = place > 0
                ranks[each[some], place[some] - 1] = self._rank(tokens[each[some], place[some] - 1], least[some])

    def _fold_long(self, word: bytes) -> np.ndarray:
        """Merge the tokens of one long word, with the pairs in a heap."""
        tokens = self._bytes[np.frombuffer(word, dtype=np.uint8)].tolist()
        before, after = list(range(-1, len(tokens) - 1)), [*range(1, len(tokens)), -1]
        first = self._rank(np.array(tokens[:-1]), np.array(tokens[1:])).tolist()
        known = {}
        heap = [(rank, k, tokens[k], tokens[k + 1]) for k, rank in enumerate(first) if rank < NONE]
        heapq.heapify(heap)
        while heap:
            rank, k, left, right = heapq.heappop(heap)
            n = after[k]
            if tokens[k] != left or n < 0 or tokens[n] != right:
                continue
            tokens[k], tokens[n], after[k] = rank, -1, after[n]
            if after[k] >= 0:
                before[after[k]] = k
            for a, b in ((before[k], k), (k, after[k])):
                if a >= 0 and b >= 0:
                    pair = tokens[a], tokens[b]
                    if pair not in known:
                        known[pair] = int(self._rank(np.array(pair[:1]), np.array(pair[1:]))[0])
                    if known[pair] < NONE:
                        heapq.heappush(heap, (known[pair], a, *pair))
        return np.array([t for t in tokens if t >= 0])

    def _learn(self, words: list[str]) -> None:
        """Find the ids of words and remember them, four bytes each. A word that is a token needs no merges."""
        by_length: dict[int, list[str]] = {}
        for word in words:
            data = word.encode()
            if data in self.ranks:
                self._known[word] = self.ranks[data].to_bytes(4, "little")
            else:
                by_length.setdefault(len(data), []).append(word)
        for length, some in by_length.items():
            if length > LONG:
                self._known.update((w, self._fold_long(w.encode()).astype("<u4").tobytes()) for w in some)
                continue
            for k in range(0, len(some), CELLS // length):
                part = some[k:k + CELLS // length]
                tokens = self._bytes[np.frombuffer("".join(part).encode(), dtype=np.uint8)].reshape(-1, length)
                for rows, found in self._fold(tokens):
                    size, data = 4 * found.shape[1], found.astype("<u4").tobytes()
                    self._known.update((part[r], data[i * size:(i + 1) * size]) for i, r in enumerate(rows.tolist()))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text as little-endian unsigned 32-bit integers; a null text has none."""
        words = [_WORD.findall(t) if t else [] for t in texts]
        new = set().union(*words)
        if len(self._known) + len(new) > KNOWN_WORDS:
            self._known = {w: self._known[w] for w in new if w in self._known}
        self._learn([w for w in new if w not in self._known])
        return [b"".join(map(self._known.__getitem__, some)) for some in words]


@lru_cache(maxsize=1)
def _coder(ranks: bytes) -> BytePairs:
    return BytePairs({token: rank for rank, token in tokens_by_id(ranks).items()})


@lru_cache(maxsize=1)
def _pieces(ranks: bytes) -> dict[int, bytes]:
    return tokens_by_id(ranks)


def _id_lists(packed: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(packed), dtype="<i4")))


def encode(docs: DataFrame, ranks_file: str, text: str = "text", packed: bool = False) -> DataFrame:
    """Put a column ``ids`` in place of every row's text; a null text has no ids.

    Ids are an array of integers, or with ``packed`` binary: four bytes each, the lowest first. A
    column ``ids`` that was there before gives way.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_rank_file(ranks_file))
    kept = [f for f in docs.schema.fields if f.name not in (text, "ids")]
    places = [docs.columns.index(f.name) for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            found = _coder(ranks.value).encode(part.column(text).to_pylist())
            ids = pa.array(found, pa.binary()) if packed else _id_lists(found)
            yield pa.RecordBatch.from_arrays([*[part.column(k) for k in places], ids], [*[f.name for f in kept], "ids"])

    kind = T.BinaryType() if packed else T.ArrayType(T.IntegerType())
    return docs.mapInArrow(run, T.StructType([*kept, T.StructField("ids", kind)]))


def decode(rows: DataFrame, ranks_file: str) -> DataFrame:
    """Add the bytes ``decoded`` that the ``ids`` of every row stand for, in either form that ``encode`` gives.

    Null ids give null. A column ``decoded`` that was there before gives way.
    """
    ranks = rows.sparkSession.sparkContext.broadcast(read_rank_file(ranks_file))
    kept = [f for f in rows.schema.fields if f.name != "decoded"]
    places = [rows.columns.index(f.name) for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(k, DECODED_ROWS)
                ids = (None if x is None else np.frombuffer(x, dtype="<u4").tolist() if isinstance(x, bytes) else x
                       for x in part.column("ids").to_pylist())
                piece = _pieces(ranks.value).__getitem__
                decoded = pa.array([None if x is None else b"".join(map(piece, x)) for x in ids], pa.binary())
                yield pa.RecordBatch.from_arrays([*[part.column(i) for i in places], decoded], [*[f.name for f in kept], "decoded"])

    return rows.mapInArrow(run, T.StructType([*kept, T.StructField("decoded", T.BinaryType())]))
