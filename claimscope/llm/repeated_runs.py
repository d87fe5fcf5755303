"""Stretches of text that repeat themselves, from an enhanced suffix array.

A run is a stretch of words with a period: each word equals the one ``period``
places before it.  The last two periods of a run form a square whose two
halves part right after it, so their suffixes agree on exactly one period.
Such squares are found in the intervals of the suffix array: where the longest
common prefix of two neighbours is ``depth``, each suffix of the smaller side
is moved by ``depth`` words and looked up in the inverse array; on the other
side it completes a square.  Squares are then rotated to the left as far as they
go, and those that cover the same stretch are one run with the smallest period.
No tree is built, and the work is that of sorting, whatever the repetition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.pieces import SPACES, Pieces, Texts

WORDS_AT_ONCE = 400_000
SUFFIXES_AT_ONCE = 1_000_000


class SuffixArray:
    """Sorted suffixes of a sequence of codes, with the names of all stretches of 1, 2, 4, ... codes.

    ``names[h]`` gives equal numbers to equal stretches of ``2**h`` codes.
    """

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        self.order = np.argsort(codes, kind="stable")
        ranks = np.full(n + 1, -1, np.int64)  # the last stands for the end
        sorted_codes = codes[self.order]
        new = np.append(True, sorted_codes[1:] != sorted_codes[:-1])
        ranks[self.order] = np.flatnonzero(new)[np.cumsum(new) - 1]
        self.names = [ranks.astype(np.int32)]
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        width = 1
        while len(tied):
            # only suffixes that still share their name are sorted on, within the places they hold
            suffix = self.order[tied]
            key = ranks[suffix] * (n + 1) + ranks[np.minimum(suffix + width, n)] + 1
            by = np.argsort(key, kind="stable")
            suffix, key = suffix[by], key[by]
            self.order[tied] = suffix
            new = np.append(True, key[1:] != key[:-1])
            ranks[suffix] = tied[np.flatnonzero(new)[np.cumsum(new) - 1]]
            self.names.append(ranks.astype(np.int32))
            tied = tied[~(new & np.append(new[1:], True))]
            width *= 2
        self.place = ranks[:n]  # the inverse array

    def common_prefixes(self) -> np.ndarray:
        """How many codes each suffix shares with the one before it; 0 at both ends."""
        shared = np.zeros(len(self.order) + 1, np.int64)
        at = 1 + np.flatnonzero(self.names[0][self.order[1:]] == self.names[0][self.order[:-1]])
        left, right = self.order[at - 1], self.order[at]
        for height in range(len(self.names) - 1, -1, -1):
            step = np.where(self.names[height][left] == self.names[height][right], 1 << height, 0)
            left, right = left + step, right + step
        shared[at] = right - self.order[at]
        return shared

    def shared_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many codes right before two positions are equal."""
        moved = left
        for height in range(len(self.names) - 1, -1, -1):
            width = 1 << height
            a, b = left - width, right - width
            step = np.where((a >= 0) & (self.names[height][np.maximum(a, 0)] == self.names[height][np.maximum(b, 0)]), width, 0)
            left, right = left - step, right - step
        return moved - left


def _interval_ends(shared: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest smaller prefix to the left of each place, and the nearest one to the right that is not larger."""
    ends = []
    for side, passes in ((-1, np.greater_equal), (1, np.greater)):
        near = np.arange(len(shared)) + side
        todo = at
        while len(todo):
            met = near[todo]
            going = passes(shared[met], shared[todo])
            todo, met = todo[going], met[going]
            near[todo] = near[met]
        ends.append(near[at])
    return ends[0], ends[1]


def _squares(suffixes: SuffixArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start and half length of every square that can't be rotated to the right."""
    shared = suffixes.common_prefixes()
    at = np.flatnonzero(shared)
    if not len(at):
        return
    low, high = _interval_ends(shared, at)
    left_is_smaller = at - low <= high - at
    begin = np.where(left_is_smaller, low, at)
    size = np.minimum(at - low, high - at)
    other, other_end = np.where(left_is_smaller, at, low), np.where(left_is_smaller, high, at)
    total = np.cumsum(size)
    n, done = len(suffixes.order), 0
    while done < len(at):
        end = max(done + 1, int(np.searchsorted(total, (total[done - 1] if done else 0) + SUFFIXES_AT_ONCE, "right")))
        part, count = slice(done, end), size[done:end]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        start = suffixes.order[np.repeat(begin[part], count) + within]
        depth = np.repeat(shared[at[part]], count)
        from_place, to_place = np.repeat(other[part], count), np.repeat(other_end[part], count)
        for moved, first in ((start + depth, start), (start - depth, start - depth)):
            place = suffixes.place[np.clip(moved, 0, n - 1)]
            hit = (moved >= 0) & (moved < n) & (place >= from_place) & (place < to_place)
            yield first[hit], depth[hit]
        done = end


def find_runs(codes: np.ndarray, least: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs of at least ``least`` codes, by start and period.

    A run holds its period at least twice, and no neighbouring code extends it.
    """
    none = np.empty(0, np.int64)
    if len(codes) < 2:
        return none, none, none
    suffixes = SuffixArray(codes)
    found = list(_squares(suffixes))
    start = np.concatenate([none] + [s for s, _ in found])
    period = np.concatenate([none] + [p for _, p in found])
    end = start + 2 * period
    start = start - suffixes.shared_before(start, start + period)
    long_enough = end - start >= least
    start, end, period = start[long_enough], end[long_enough], period[long_enough]
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    smallest = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])) if len(by) else np.empty(0, bool)
    start, end, period = start[smallest], end[smallest], period[smallest]
    by = np.lexsort((period, start))
    return start[by], (end - start)[by], period[by]


def _runs_of_texts(column: pa.Array, least: int) -> pa.StructArray:
    words = Pieces.cut(Texts.of(column), SPACES)
    inside = words.within_texts()
    found = []
    for part in words.portions(WORDS_AT_ONCE):
        first, last = words.starts[part.start], words.starts[part.stop]
        start, length, period = find_runs(inside[first:last], least)
        found.append((start + first, length, period))
    start, length, period = (np.concatenate([np.empty(0, np.int64), *parts]) for parts in zip(*found)) if found else (np.empty(0, np.int64),) * 3
    owner = np.searchsorted(words.starts, start, "right") - 1
    # what follows a run's first period only repeats it
    change = np.zeros(len(words.codes) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    ends = np.concatenate(([0], np.cumsum(kept)))[words.starts].astype(np.int32)
    texts = pc.binary_join(pa.ListArray.from_arrays(ends, words.values.take(pa.array(words.codes[kept]))), " ")
    runs = pa.StructArray.from_arrays([pa.array(start - words.starts[owner]), pa.array(length), pa.array(period)], ["start", "length", "period"])
    offsets = np.searchsorted(owner, np.arange(len(column) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, runs), texts], ["runs", "collapsed"])


def with_repeated_runs(documents: DataFrame, least: int = 12, text_col: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every document, from its whole text.

    ``runs`` lists start (word number from 0), length and smallest period, in
    words, of each stretch of at least ``least`` words that repeats itself; the
    longest possible ones, by start and period.  ``collapsed`` is the text's words
    joined by single spaces, with one period left of each run.  Words are
    separated by ASCII white space.  A null, empty or wordless text has no runs
    and collapses to an empty text.  Columns of these names are replaced.
    """
    def find(texts: pa.Array) -> pa.Array:
        return _runs_of_texts(texts, least)

    found = F.arrow_udf(find, "runs array<struct<start:long,length:long,period:long>>, collapsed string")
    # without this, Spark runs it once for each field that is read
    found = found.asNondeterministic()
    return (documents.withColumn("__found", found(F.col(text_col)))
            .withColumns({"runs": F.col("__found.runs"), "collapsed": F.col("__found.collapsed")}).drop("__found"))
