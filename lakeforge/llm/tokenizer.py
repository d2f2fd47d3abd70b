"""Subword ids of a public byte-level vocabulary, for use inside tasks."""

from __future__ import annotations

import base64
from functools import lru_cache

import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_rank_file(path: str) -> bytes:
    """The content of a rank file: a base64 token and its id on every line."""
    with open(path, "rb") as file:
        return file.read()


def tokens_by_id(ranks: bytes) -> dict[int, bytes]:
    return {int(b): base64.b64decode(a) for a, b in (line.split() for line in ranks.splitlines() if line)}


@lru_cache(maxsize=1)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={token: k for k, token in tokens_by_id(ranks).items()})
