"""Secrets in texts, with multipart credentials linked to each other.

Three kinds are reported wherever they stand: values assigned to a secret's
name (``assign``), access key ids (``access``) and long hexadecimal strings
(``hex``). Parts of a credential that prove little alone are weak candidates:
account names (``account``), random-looking keys and short passwords
(``key``), and service addresses (``endpoint``). These are reported only if
the parts that complete them stand in the same scope, a stretch of
``SCOPE_CHARS`` characters: a key next to an account or access id, an account
next to a key or secret, an endpoint next to both.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.words import slices

SCOPE_CHARS = 200
MASK = "[SECRET]"
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "account", "key", "endpoint")

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
ACCOUNT = re.compile(r"""(?ai)(?<![A-Za-z0-9])(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]+""")
KEY = re.compile(r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[0-9a-z+/]*[A-Z])(?=[0-9A-Z+/]*[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])")
# Starts only where a run of scheme characters does, so long runs are read once.
ENDPOINT = re.compile(r"""(?<![A-Za-z0-9+-])[0-9+-]*([A-Za-z][A-Za-z0-9+-]*://[^\s"'<>]+)""")

Span = tuple[int, int]


def near(spans: list[Span], others: list[Span], reach: int = SCOPE_CHARS) -> list[Span]:
    """The spans that have one of ``others`` within ``reach`` characters.

    Both lists are sorted and without overlaps, so the first of ``others`` that
    ends late enough decides.
    """
    ends = [end for _, end in others]
    out = []
    for start, end in spans:
        k = bisect_left(ends, start - reach)
        if k < len(others) and others[k][0] <= end + reach:
            out.append((start, end))
    return out


def _merged(spans: list[Span]) -> list[Span]:
    out: list[Span] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in code points) of all secrets, by start, then kind."""
    assigned = [(m.span(), len(m[2]) >= 8) for m in ASSIGN.finditer(text)]
    found = {"assign": [span for span, long in assigned if long],
             "access": [m.span() for m in ACCESS.finditer(text)],
             "hex": [m.span() for m in HEX.finditer(text)]}
    accounts = [m.span() for m in ACCOUNT.finditer(text)]
    identifiers = _merged(found["access"] + accounts)
    if identifiers:
        weak = _merged([m.span() for m in KEY.finditer(text)] + [span for span, long in assigned if not long])
        strong = _merged(found["assign"] + found["hex"])
        found["key"] = near(weak, identifiers)
        found["account"] = near(accounts, _merged(weak + strong))
        found["endpoint"] = near(near([m.span(1) for m in ENDPOINT.finditer(text)], identifiers), _merged(weak + strong))
    return sorted(((kind, *span) for kind, spans in found.items() for span in spans),
                  key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of kind, start and end.

    A null or empty text has no spans. Repeated rows give repeated results.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            spans = [[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t or "")]
                     for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {id_type}, spans array<struct<kind:string,start:int,end:int>>")


def mask_text(text: str) -> str:
    """The text with every stretch of secrets replaced by ``MASK``."""
    out, at = [], 0
    for start, end in _merged([(s, e) for _, s, e in find_secrets(text)]):
        out += [text[at:start], MASK]
        at = end
    return "".join([*out, text[at:]])


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with secrets in ``text`` masked; a null text stays null."""
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            field = part.schema.field(place)
            clean = [t if t is None else mask_text(t) for t in part.column(place).to_pylist()]
            yield part.set_column(place, field, pa.array(clean, field.type))

    return docs.mapInArrow(run, docs.schema)
