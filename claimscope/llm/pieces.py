"""Words and lines of a whole batch of texts, as arrays.

The texts of an Arrow batch lie one after another in one buffer of bytes, so
they are cut at their separators all at once.  Equal pieces get equal codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LINE_ENDS = np.arange(256) == 0x0A


@dataclass
class Texts:
    """The bytes of a batch of texts; text ``i`` lies between ``starts[i]`` and ``starts[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """A null text counts as empty."""
        column = column.fill_null("").cast(pa.large_binary())
        _, offsets, data = column.buffers()
        starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
        return cls(data[starts[0]:starts[-1]], starts - starts[0])

    def count(self, mask: np.ndarray) -> np.ndarray:
        """In how many of its bytes each text has ``mask`` set."""
        return count_per_text(mask, self.starts)


def count_per_text(mask: np.ndarray, starts: np.ndarray) -> np.ndarray:
    sums = np.add.reduceat(np.append(mask, False), starts[:-1], dtype=np.int64) if len(starts) > 1 else np.empty(0, np.int64)
    return np.where(np.diff(starts) > 0, sums, 0)


@dataclass
class Pieces:
    """The pieces of each text in order; those of text ``i`` lie between ``starts[i]`` and ``starts[i + 1]``."""

    codes: np.ndarray
    starts: np.ndarray
    values: pa.Array  # by code

    @classmethod
    def cut(cls, texts: Texts, separators: np.ndarray) -> "Pieces":
        """Cut at every byte that ``separators`` marks; empty pieces are none."""
        inside = ~separators[texts.data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = texts.starts[texts.starts < len(inside)]
        first[edges] = inside[edges]
        begins = np.flatnonzero(first)
        kept = texts.data[inside]
        lengths = np.add.reduceat(inside, begins, dtype=np.int64) if len(begins) else np.empty(0, np.int64)
        offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)  # an Arrow batch of texts stays below 2 GB
        pieces = pa.Array.from_buffers(pa.string(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
        encoded = pieces.dictionary_encode()
        return cls(encoded.indices.to_numpy().astype(np.int64), np.searchsorted(begins, texts.starts), encoded.dictionary)

    def within_texts(self) -> np.ndarray:
        """Codes that are equal only for equal pieces of the same text."""
        owner = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        return dense(owner * max(len(self.values), 1) + self.codes)

    def portions(self, most: int) -> Iterator[slice]:
        """Runs of texts with at most ``most`` pieces together; a longer text stands alone."""
        at = 0
        while at < len(self.starts) - 1:
            end = max(at + 1, int(np.searchsorted(self.starts, self.starts[at] + most, "right")) - 1)
            yield slice(at, end)
            at = end


def dense(keys: np.ndarray) -> np.ndarray:
    """The place of each key among the distinct ones."""
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)
