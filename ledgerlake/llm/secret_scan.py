"""Finds credentials in texts: three fixed forms, and strings that a tokenizer finds hard to compress.

A BPE vocabulary packs ordinary words and names into few tokens, while a random string falls apart
into tokens of one or two characters. Long runs of key-like characters with few characters per token
are therefore reported as ``random``, once digests of known lengths, UUIDs and plain numbers (which
look random but identify things) are set aside. The three fixed forms are reported in any case.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.bpe import TreeEncoder, encoder

#: The kinds of span in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Runs that may be keys: long, with at least one letter.
KEY_LIKE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}")
#: Digests (MD5, SHA-1, SHA-224, SHA-256, SHA-384, SHA-512 in hexadecimal digits) and UUIDs.
KNOWN_IDENTIFIER = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                              r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})", re.IGNORECASE)

#: Key-like runs with fewer characters per token than this are random strings.
MIN_CHARS_PER_TOKEN = 2.0

SPANS = "array<struct<kind: string, start: int, end: int>>"


def fixed_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """The spans of the three fixed forms; a match that is too short is dropped with all it covers."""
    for m in ASSIGN.finditer(text):
        if len(m[1]) >= 6:
            yield "assign", m.start(), m.end()
    for m in ACCESS.finditer(text):
        if len(m[0]) >= 20:
            yield "access", m.start(), m.end()
    for m in HEX.finditer(text):
        yield "hex", m.start(), m.end()


def find_secrets(text: str, tokens: TreeEncoder, min_chars_per_token: float = MIN_CHARS_PER_TOKEN) -> list[tuple[str, int, int]]:
    """All spans ``(kind, start, end)`` in code points, by start and then kind."""
    found = list(fixed_spans(text))
    starts = sorted(start for _, start, _ in found)
    ends = sorted(end for _, _, end in found)
    for m in KEY_LIKE.finditer(text):
        # No span lies in between when as many have begun before the run's end as had ended by its start.
        if (bisect_left(starts, m.end()) == bisect_right(ends, m.start())
                and not KNOWN_IDENTIFIER.fullmatch(m[0])
                and len(m[0]) / len(tokens.encode(m[0])) < min_chars_per_token):
            found.append(("random", m.start(), m.end()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def secret_spans(text: Column, vocabulary: bytes, min_chars_per_token: float = MIN_CHARS_PER_TOKEN) -> Column:
    """``array<struct<kind, start, end>>`` of the secrets in a text column."""
    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        tokens = encoder(vocabulary)
        rows = [[{"kind": kind, "start": start, "end": end}
                 for kind, start, end in find_secrets(t.as_py() or "", tokens, min_chars_per_token)] for t in texts]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))
    return scan(text)


def scan_secrets(documents: DataFrame, vocabulary: bytes, text_col: str = "text") -> DataFrame:
    """Every row of ``documents`` with the ``secrets`` found in its whole text.

    NULL and empty texts have an empty list, equal texts equal lists. An earlier column named
    ``secrets`` is replaced; an empty table stays empty.
    """
    return documents.withColumn("secrets", secret_spans(F.col(text_col), vocabulary))
