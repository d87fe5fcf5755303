"""Byte-level BPE encoding and decoding as a tree reduction.

Token lists form a monoid: the lists of two neighbouring pieces of text join
into the list of the whole.  A text is halved until the pieces are short; each
piece is encoded, and neighbours are joined by re-encoding only a window around
their border.  The window grows until it begins and ends where the split
pattern always starts a new match, whatever stands on the other side: at white
space after a visible character.  No merge crosses such a place, so the tokens
outside the window are final.  Decoding joins the bytes of the tokens in the
same way.
"""

from __future__ import annotations

import base64
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPLIT = regex.compile(SPLIT_PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")
                           .replace(r"(?!\S)", r"(?!\P{White_Space})"))
SETTLED = re.compile(r"(?<=\S)[ \n]")
LEAF = 4096  # characters encoded in one go
WINDOW = 64  # characters first looked at on either side of a border


@dataclass
class Joined:
    """A piece of text and its tokens."""

    text: str
    ids: list[int]


class TreeEncoder:
    """Encodes and decodes by the ranks of one vocabulary file."""

    def __init__(self, ranks_path: str, leaf: int = LEAF):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._bytes[rank] = token
        self._leaf = leaf

    def encode(self, text: str | None) -> list[int]:
        """The token ids of a whole text; none for a null or empty one."""
        return self._reduce(text or "").ids

    def _encode(self, text: str) -> list[int]:
        if len(text) <= 4 * self._leaf:
            return self._bpe.encode_ordinary(text)
        # a border inside one very long match, whose length the encoder's own splitter can't take
        return [i for match in LONG_SPLIT.findall(text) for i in self._bpe._encode_single_piece(match)]

    def _reduce(self, text: str) -> Joined:
        if len(text) <= self._leaf:
            return Joined(text, self._encode(text))
        middle = len(text) // 2
        return self._join(self._reduce(text[:middle]), self._reduce(text[middle:]))

    def _join(self, left: Joined, right: Joined) -> Joined:
        start = self._last_settled(left.text)
        end = self._first_settled(right.text)
        before, after = left.text[start:], right.text[:end]
        kept = left.ids[:len(left.ids) - len(self._encode(before))] if start else []
        rest = right.ids[len(self._encode(after)):] if end < len(right.text) else []
        return Joined(left.text + right.text, kept + self._encode(before + after) + rest)

    @staticmethod
    def _last_settled(text: str) -> int:
        """Where the last match that nothing to the right can change has ended; 0 if nowhere."""
        width = WINDOW
        while True:
            start = max(0, len(text) - width)
            places = [m.start() for m in SETTLED.finditer(text, start)]
            if places or not start:
                return places[-1] if places else 0
            width *= 2

    @staticmethod
    def _first_settled(text: str) -> int:
        """Where the first match that nothing to the left can change begins; the text's length if nowhere."""
        found = SETTLED.search(text)
        return found.start() if found else len(text)

    def decode(self, ids) -> bytes:
        """The bytes of all tokens: those of either half are decoded, then joined."""
        if len(ids) <= self._leaf:
            return b"".join(map(self._bytes.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=4)
def tree_encoder(ranks_path: str) -> TreeEncoder:
    """The encoder of a rank file, read once per process."""
    return TreeEncoder(ranks_path)


def with_token_ids(documents: DataFrame, ranks_path: str, text_col: str = "text",
                   ids_col: str = "token_ids", decoded_col: str | None = None) -> DataFrame:
    """Add the token ids of every whole text as little-endian unsigned 32-bit integers.

    ``ranks_path`` must exist on every executor.  A null text counts as empty
    and gets zero bytes.  ``decoded_col`` names a column for the bytes that the
    ids decode to, made in the same pass.  Columns of these names are replaced.
    """
    @F.pandas_udf("ids binary, decoded binary")
    def encode(texts: pd.Series) -> pd.DataFrame:
        encoder, rows = tree_encoder(ranks_path), []
        for text in texts:  # a list of ids takes ten times the space of its bytes
            ids = encoder.encode(text)
            rows.append((np.array(ids, "<u4").tobytes(), encoder.decode(ids) if decoded_col else None))
        return pd.DataFrame(rows, columns=["ids", "decoded"])

    # without this, Spark runs it a second time for a filter on its result
    encode = encode.asNondeterministic()
    coded = documents.withColumn("__coded", encode(F.col(text_col))).withColumn(ids_col, F.col("__coded.ids"))
    if decoded_col:
        coded = coded.withColumn(decoded_col, F.col("__coded.decoded"))
    return coded.drop("__coded")


def with_decoded_bytes(encoded: DataFrame, ranks_path: str, ids_col: str = "token_ids",
                       bytes_col: str = "decoded") -> DataFrame:
    """Add the UTF-8 bytes that the token ids stand for; null ids give no bytes."""
    @F.pandas_udf("binary")
    def decode(column: pd.Series) -> pd.Series:
        encoder = tree_encoder(ranks_path)
        return pd.Series([encoder.decode(np.frombuffer(x or b"", "<u4").tolist()) for x in column], dtype=object)

    return encoded.withColumn(bytes_col, decode(F.col(ids_col)))
