"""Rule-based quality filter, run as a short-circuit cascade.

Each rule looks at some facts about a text and may reject it. A text is kept
if no rule rejects it, so the order of the rules does not change the verdict,
only the work: a text that is rejected early is not measured further. The
order comes from a sample, on which every rule is timed and its rejections are
counted; rules with more rejections per second go first.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.words import find_words, mix, slices, sums, text_bytes, windows

WINDOW_WORDS = 5


def _table(chars: str) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(chars.encode())] = True
    return out


_SYMBOLS = _table("#*$%&|<>")
_LARGE = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_SMALL = _table("abcdefghijklmnopqrstuvwxyz")
_BLANK = _table(" \t\n\v\f\r")


class TextFacts:
    """Facts about each text of a column, measured when first asked for."""

    def __init__(self, texts: pa.Array):
        self.texts = texts

    def __len__(self) -> int:
        return len(self.texts)

    @cached_property
    def _bytes(self):
        return text_bytes(self.texts)

    def _count(self, flags: np.ndarray) -> np.ndarray:
        return sums(flags, self._bytes[1])

    @cached_property
    def words(self):
        return find_words(self.texts)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.words.offsets).astype(np.int64)

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points inside words."""
        data = self._bytes[0]
        return self._count(((data & 0xC0) != 0x80) & ~_BLANK[data])

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """Characters out of ``#*$%&|<>``."""
        return self._count(_SYMBOLS[self._bytes[0]])

    @cached_property
    def large_share(self) -> np.ndarray:
        """Share of A-Z among the letters a-z and A-Z."""
        data = self._bytes[0]
        large, small = self._count(_LARGE[data]), self._count(_SMALL[data])
        return large / np.maximum(large + small, 1)

    @cached_property
    def n_lines(self) -> np.ndarray:
        return self._lines[0]

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Lines that hold a word and equal an earlier line."""
        return self._lines[1]

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        total, repeated = np.zeros(len(self), dtype=np.int64), np.zeros(len(self), dtype=np.int64)
        for i, text in enumerate(self.texts.to_pylist()):
            lines = [x for x in (text or "").split("\n") if x.strip(" \t\v\f\r")]
            total[i], repeated[i] = len(lines), len(lines) - len(set(lines))
        return total, repeated

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words inside runs of five words that occur at least twice in the text."""
        found, first = windows(self.words, WINDOW_WORDS)
        keys = found + mix(self.words.text_index()[first].astype(np.uint64))
        _, which, count = np.unique(keys, return_inverse=True, return_counts=True)
        again, inside = first[count[which] > 1], np.zeros(len(self.words.hashes), dtype=bool)
        for k in range(WINDOW_WORDS):
            inside[again + k] = True
        return sums(inside, self.words.offsets)

    @cached_property
    def n_stutters(self) -> np.ndarray:
        """Words equal to the word before them."""
        same = np.zeros(len(self.words.hashes), dtype=bool)
        same[1:] = self.words.hashes[1:] == self.words.hashes[:-1]
        first = self.words.offsets[:-1]
        same[first[first < len(same)]] = False
        return sums(same, self.words.offsets)


class Rule(NamedTuple):
    """``rejects`` takes TextFacts and returns a flag for each text."""

    name: str
    rejects: Callable[[TextFacts], np.ndarray]


DEFAULT_RULES = (
    Rule("few_words", lambda t: t.n_words < 5),
    Rule("symbols", lambda t: 8 * t.n_symbols > t.n_words),
    Rule("capitals", lambda t: t.large_share > 0.3),
    Rule("repeated_lines", lambda t: 5 * t.n_dup_lines > 2 * t.n_lines),
    Rule("repeated_words", lambda t: 5 * t.n_repeat_words > t.n_words),
    Rule("stutter", lambda t: 4 * t.n_stutters > t.n_words),
    Rule("word_length", lambda t: (t.word_chars < 2 * t.n_words) | (t.word_chars > 20 * t.n_words)),
)


def first_rejections(facts: TextFacts, rules: Sequence[Rule]) -> np.ndarray:
    """For each text the number of the first rule that rejects it, or -1.

    Later rules see only the texts still left, once these are under half.
    """
    out, left, at = np.full(len(facts), -1), np.ones(len(facts), dtype=bool), np.arange(len(facts))
    for k, rule in enumerate(rules):
        bad = rule.rejects(facts) & left
        out[at[bad]] = k
        left &= ~bad
        if not left.any():
            break
        if 2 * left.sum() < len(left):
            facts, at = TextFacts(facts.texts.filter(pa.array(left))), at[left]
            left = np.ones(len(at), dtype=bool)
    return out


def order_rules(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text: str = "text",
                sample_rows: int = 2000, seed: int = 17) -> list[Rule]:
    """Rules by rejected texts per second, measured on about ``sample_rows`` random rows."""
    rules = list(rules)

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = []
            for k, rule in enumerate(rules):
                began = time.thread_time()
                rejected = int(rule.rejects(TextFacts(part.column("text"))).sum())
                rows.append({"rule": k, "seconds": time.thread_time() - began, "rejected": rejected})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [("rule", pa.int32()), ("seconds", pa.float64()), ("rejected", pa.int64())]))

    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = docs.select(F.col(f"`{text}`").cast("string").alias("text")).sample(fraction=share, seed=seed)
    found = {r.rule: r.rejected / max(r.seconds, 1e-9) for r in sample.mapInArrow(
        trial, "rule int, seconds double, rejected long").groupBy("rule").agg(
        F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: (-found.get(k, 0.0), k))]


FACTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, doc_id: str = "doc_id", text: str = "text",
          facts: Sequence[str] = FACTS, sample_rows: int = 2000) -> DataFrame:
    """One row per document: its id, the named ``facts`` and ``rejected_by``.

    ``rejected_by`` is null for a kept document, else the rule that rejected it;
    where several would, it is the one that the cascade came to first. A null
    text counts as empty. Repeated rows give repeated results, an empty table
    an empty one. Other columns of ``docs`` are not read.
    """
    cascade, facts = order_rules(docs, rules, text, sample_rows), list(facts)
    names = pa.array([r.name for r in cascade], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            seen = TextFacts(part.column("text"))
            values = [pa.array(getattr(seen, f), pa.int64()) for f in facts]
            found = first_rejections(seen, cascade)
            verdict = names.take(pa.array(found, pa.int32(), mask=found < 0))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *values, verdict],
                                             ["doc_id", *facts, "rejected_by"])

    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, ", ".join([f"doc_id {kind}", *(f"{f} long" for f in facts), "rejected_by string"]))
