"""Byte-level BPE encoding and decoding as a tree reduction.

A text is halved until its pieces are short, each piece is encoded on its own, and neighbours are
joined on the way back up. Only tokens near a seam can change when two pieces meet, so a join
re-encodes a window around the seam and keeps everything else. The window grows on both sides until
it ends at a *stable cut*: a white-space character that follows a non-white-space one. No match of
the split pattern can contain such a pair and no match before the cut looks past it, so the tokens
outside the window are those of the whole text. Decoding concatenates the tokens' bytes up the same
kind of tree.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Splits a text into the words that are encoded separately (the pattern published with the rank files).
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The Unicode White_Space characters, which ``\s`` stands for in the split pattern.
WHITE_SPACE = frozenset("\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
                        "\u200a\u2028\u2029\u202f\u205f\u3000")


def read_vocabulary(path: str | None = None) -> bytes:
    """The content of a rank file; by default the multilingual one in the folder ``TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")).read_bytes()


class TreeEncoder:
    """Encodes and decodes texts with one vocabulary of ``base64-bytes rank`` lines."""

    def __init__(self, vocabulary: bytes, leaf_chars: int = 4096):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.leaf_chars = max(2, leaf_chars)
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        by_rank = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            by_rank[rank] = token
        self.sizes = np.array([len(t) for t in by_rank])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.all_bytes = np.frombuffer(b"".join(by_rank), np.uint8)

    def encode(self, text: str) -> np.ndarray:
        """The token ids of ``text``; text that looks like a special token is ordinary text."""
        return self._encode(text, 0, len(text))

    def _leaf(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), np.int32)

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self.leaf_chars:
            return self._leaf(text[start:end])
        middle = (start + end) // 2
        left, right = self._encode(text, start, middle), self._encode(text, middle, end)
        low, high = middle, middle
        while low > start and not self._is_stable(text, low):
            low -= 1
        while high < end and not self._is_stable(text, high):
            high += 1
        kept_left = len(left) - self._tokens_in(left[::-1], text[low:middle])
        dropped_right = self._tokens_in(right, text[middle:high])
        return np.concatenate([left[:kept_left], self._leaf(text[low:high]), right[dropped_right:]])

    @staticmethod
    def _is_stable(text: str, at: int) -> bool:
        return text[at] in WHITE_SPACE and text[at - 1] not in WHITE_SPACE

    def _tokens_in(self, ids: np.ndarray, text: str) -> int:
        """How many of the first ``ids`` make up ``text``."""
        size = len(text.encode())
        near = ids[:size]  # every token has at least one byte
        return int(np.searchsorted(np.cumsum(self.sizes[near]), size)) + 1 if size else 0

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf_chars:
            sizes = self.sizes[ids]
            ends = np.cumsum(sizes)
            return self.all_bytes[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(sizes.sum())].tobytes()
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """The token ids of every text; NULL has none."""
        ends, ids = _in_a_row(self.encode(t.as_py() or "") for t in texts)
        values = pa.Array.from_buffers(pa.int32(), ids.size // 4, [None, ids])
        return pa.ListArray.from_arrays(pa.array(ends // 4, pa.int32()), values)

    def decode_all(self, rows: pa.Array) -> pa.Array:
        """The bytes of every list of token ids; NULL has none."""
        ends, found = _in_a_row(self.decode(r.values.to_numpy()) if r.is_valid else b"" for r in rows)
        return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.array(ends, pa.int32()).buffers()[1], found])


def _in_a_row(pieces: Iterable[np.ndarray | bytes]) -> tuple[np.ndarray, pa.Buffer]:
    """Where each piece ends, after a 0, and all their bytes.

    Each piece is written as it comes: thousands of them held at once leave a worker's memory in
    fragments, which it keeps for all later tasks.
    """
    sink, ends = pa.BufferOutputStream(), [0]
    for piece in pieces:
        sink.write(piece)
        ends.append(sink.tell())
    return np.array(ends), sink.getvalue()


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: bytes) -> TreeEncoder:
    """One encoder for each vocabulary and Python process."""
    return TreeEncoder(vocabulary)


def token_ids(text: Column, vocabulary: bytes) -> Column:
    """``array<int>`` of the token ids of a text column; NULL and empty texts give an empty array."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encoder(vocabulary).encode_all(texts)
    return encode(text)


def decoded(ids: Column, vocabulary: bytes) -> Column:
    """The bytes that a column of token ids stands for; NULL gives no bytes."""
    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        return encoder(vocabulary).decode_all(rows)
    return decode(ids)


def tokenize(documents: DataFrame, vocabulary: bytes, text_col: str = "text") -> DataFrame:
    """Every row of ``documents`` with its ``token_ids`` and the ``decoded`` bytes that they give back.

    NULL and empty texts have no tokens and no bytes; equal texts have equal ids. All other columns
    stay, except earlier ones of these two names, which are replaced. An empty table stays empty.
    """
    with_ids = documents.withColumn("token_ids", token_ids(F.col(text_col), vocabulary))
    return with_ids.withColumn("decoded", decoded(F.col("token_ids"), vocabulary))
