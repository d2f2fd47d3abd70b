"""Packing token ids into rows of fixed length, without loss.

Documents are encoded and packed in blocks, each within its task. Documents
longer than a row are split: full rows first, then a remainder. Remainders and
short documents are packed best-fit decreasing, longest first, each into the row
with the least room that still holds it. A segment tree over the possible
amounts of room finds that row in logarithmic time.

A packed row holds its ids as one binary value, where each document begins
(cumulative segment lengths, at which positions start again from 0), and the
document and offset that every segment comes from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.tokenizer import encoding, read_rank_file
from lakeforge.llm.words import slices

BLOCK_TOKENS = 1 << 21
ROW_TOKENS = 2048

PACKED = ("ids binary, n_tokens int, cumulative_lengths array<int>, position_resets array<int>, "
          "doc_ids array<{}>, doc_offsets array<long>")


class RoomTree:
    """A segment tree over amounts of room: how many open rows have each."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.count = [0] * (2 * self.size)

    def add(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += change
            node >>= 1

    def least_at_or_above(self, room: int) -> int | None:
        """The least room of an open row that is at least ``room``."""
        node = room + self.size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        return node - self.size


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of item numbers; every item is in one row, and no row exceeds ``capacity``."""
    tree, rows, by_room = RoomTree(capacity), [], {}
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        room = tree.least_at_or_above(lengths[item])
        if room is None:
            row, room = len(rows), capacity
            rows.append([])
        else:
            row = by_room[room].pop()
            tree.add(room, -1)
        rows[row].append(item)
        by_room.setdefault(room - lengths[item], []).append(row)
        tree.add(room - lengths[item], 1)
    return rows


def pack(doc_ids: list, tokens: list[np.ndarray], capacity: int) -> Iterator[dict]:
    """Packed rows of one block of encoded documents; empty ones take no room."""
    pieces = [(d, at) for d, ids in enumerate(tokens) for at in range(0, len(ids), capacity)]
    lengths = [min(capacity, len(tokens[d]) - at) for d, at in pieces]
    for row in best_fit_decreasing(lengths, capacity):
        ends = np.cumsum([lengths[i] for i in row]).tolist()
        ids = np.concatenate([tokens[pieces[i][0]][pieces[i][1]:pieces[i][1] + lengths[i]] for i in row])
        yield {"ids": ids.astype("<u4").tobytes(), "n_tokens": ends[-1], "cumulative_lengths": [0, *ends],
               "position_resets": [0, *ends[:-1]], "doc_ids": [doc_ids[pieces[i][0]] for i in row],
               "doc_offsets": [pieces[i][1] for i in row]}


def pack_documents(docs: DataFrame, rank_file: str, row_tokens: int = ROW_TOKENS, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Encode every document and pack the ids into rows of up to ``row_tokens``.

    ``ids`` holds little-endian unsigned 32-bit integers. The segments of a
    document, in order of their offset, give back all its ids. Null and empty
    texts have no ids and so no segment. ``rank_file`` is read on the driver.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_rank_file(rank_file))
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, ids, tokens, held = encoding(ranks.value).encode_to_numpy, [], [], 0
        schema = None

        def flush():
            rows = list(pack(ids, tokens, row_tokens))
            for k in range(0, len(rows), 256):
                yield pa.RecordBatch.from_pylist(rows[k:k + 256], schema=schema)

        for part in slices(batches, "text"):
            schema = schema or pa.schema([
                ("ids", pa.binary()), ("n_tokens", pa.int32()), ("cumulative_lengths", pa.list_(pa.int32())),
                ("position_resets", pa.list_(pa.int32())), ("doc_ids", pa.list_(part.schema.field("doc_id").type)),
                ("doc_offsets", pa.list_(pa.int64()))])
            for key, t in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                ids.append(key)
                tokens.append(encode(t or "", disallowed_special=()))
                held += len(tokens[-1])
                if held >= BLOCK_TOKENS:
                    yield from flush()
                    ids, tokens, held = [], [], 0
        if ids:
            yield from flush()

    return source.mapInArrow(run, PACKED.format(id_type))


def write_packed(packed: DataFrame, folder: str) -> None:
    """Store packed rows as a Parquet dataset in a new ``folder``; every task writes its own rows.

    ``ids`` stays binary, so a reader maps it to integers without parsing.
    """
    packed.write.mode("errorifexists").parquet(folder)
