"""Random forests of which each leaves one fold of the rows out, so that no row is scored by trees that saw it.

Every tree is grown on all labelled rows of the other folds, one level at a
time.  Features are read as the numbers of at most 64 bins and packed, some 20
bytes a row, so going over all rows once per level is cheap.  A task counts its
rows by tree, node, tried feature and bin; the sums choose the splits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.session import checkpointed, prepare_python

BINS = 64
BLOCK = 1 << 16  # rows that are counted together


@dataclass
class Forests:
    """The trees of all forests, those of the first fold's forest first.

    A tree's nodes are numbered from the root, 0; those below node n are 2n+1 and
    2n+2.  Below a node without a split all rows go left, down to the last level.
    """

    edges: list[np.ndarray]  # by feature: the highest value of each bin but the last
    folds: int
    depth: int
    feature: np.ndarray  # by tree and node
    highest: np.ndarray  # by tree and node: the last bin that goes left
    share: np.ndarray  # by tree and node: share of positive rows

    def bins(self, columns: list[np.ndarray]) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, c).astype(np.uint8) for e, c in zip(self.edges, columns)])

    def nodes(self, tree: int, flat: np.ndarray, start: np.ndarray, depth: int) -> np.ndarray:
        """The node of a tree that rows reach after ``depth`` steps; their bins begin at ``start`` in ``flat``."""
        feature, highest = self.feature[tree], self.highest[tree]
        node = np.zeros(len(start), np.intp)
        for _ in range(depth):
            right = flat.take(start + feature.take(node)) > highest.take(node)
            node *= 2
            node += 1
            node += right
        return node

    def scores(self, fold: np.ndarray, columns: list[np.ndarray]) -> np.ndarray:
        """Mean share of positive rows where each row ends in the trees that never saw its fold."""
        score, trees = np.zeros(len(fold)), len(self.feature) // self.folds
        for start in range(0, len(fold), BLOCK):
            bins = self.bins([c[start:start + BLOCK] for c in columns])
            for left_out in range(self.folds):
                at = np.flatnonzero(fold[start:start + BLOCK] == left_out)
                total = np.zeros(len(at))
                for tree in range(left_out * trees, (left_out + 1) * trees):
                    total += self.share[tree].take(self.nodes(tree, bins.ravel(), at * len(columns), self.depth))
                score[start + at] = total / trees
        return score

    def score(self, fold: str, names: list[str]) -> Column:
        """``scores`` as a column."""
        @F.arrow_udf("double")
        def scored(fold: pa.Array, *columns: pa.Array) -> pa.Array:
            return pa.array(self.scores(fold.to_numpy(zero_copy_only=False), [c.to_numpy(zero_copy_only=False) for c in columns]))

        return scored(fold, *names)


def bin_edges(rows: DataFrame, names: list[str]) -> list[np.ndarray]:
    """Per feature, where its bins end: after each value if it has few, else at even shares of the rows.

    The smallest value always has a bin of its own.
    """
    steps = 16 * (BINS - 1)
    found = rows.approxQuantile(names, [i / steps for i in range(steps + 1)], 0.25 / steps)
    edges = []
    for values in found:
        different = np.unique(values)
        edges.append(different[:-1] if len(different) <= BINS else np.unique(values[:-1:16]))
    return edges


def best_splits(sums: np.ndarray, tried: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Each node's feature and last bin to the left, by Gini impurity, and the positive shares to both sides.

    ``sums`` counts rows by node, tried feature, bin and label.  Without a split
    of at least ``least`` rows a side that parts the labels better, all go left.
    """
    def purity(n):
        return (n ** 2).sum(-1) / np.maximum(n.sum(-1), 1)

    left = sums.cumsum(axis=2).astype(float)
    whole = left[:, :, -1:]
    right = whole - left
    gain = purity(left) + purity(right) - purity(whole)
    gain[(left.sum(-1) < least) | (right.sum(-1) < least)] = 0
    node, best = np.arange(len(sums)), gain.reshape(len(sums), -1).argmax(axis=1)
    which, last = best // BINS, best % BINS
    split = gain[node, which, last] > 1e-9 * whole[:, 0, 0].sum(-1)
    sides = [np.where(split[:, None], side[node, which, last], whole[:, 0, 0]) for side in (left, right)]
    with np.errstate(invalid="ignore"):
        shares = [side[:, 1] / side.sum(-1) for side in sides]  # NaN where no row came
    return np.where(split, tried[node, which], 0), np.where(split, last, BINS), *shares


def fit_forests(rows: DataFrame, names: list[str], key: str, fold: str, label: str, folds: int, trees: int = 60,
                depth: int = 7, least: int = 20, rate: float = 0.7, seed: int = 42) -> Forests:
    """A forest for each fold, grown on the labelled rows of all others.

    Each tree takes a row as often as a Poisson draw around ``rate`` says, which
    depends on ``key`` alone, and tries a random few features at each node.
    """
    prepare_python(rows.sparkSession)
    known = rows.where(F.col(label).isNotNull())
    counts = {(r[fold], r[label]): r["count"] for r in known.groupBy(fold, label).count().collect()}
    size, rng = (folds * trees, 2 ** (depth + 1) - 1), np.random.default_rng(seed)
    forests = Forests([np.empty(0)] * len(names), folds, depth, np.zeros(size, np.intp), np.full(size, BINS, np.uint8), np.zeros(size))
    for left_out in range(folds):
        others, positive = (sum(n for (f, kind), n in counts.items() if f != left_out and kind == which) for which in (0, 1))
        forests.share[left_out * trees:(left_out + 1) * trees] = positive / max(others + positive, 1)
    if len({kind for _, kind in counts}) < 2:
        return forests  # nothing to tell apart
    forests.edges = bin_edges(known, names)
    layout = np.dtype([("key", np.uint64), ("fold", np.uint8), ("bins", np.uint8, (len(names),))])

    def pack(batches):
        for batch in batches:
            packed = np.empty(batch.num_rows, layout)
            key, fold, label, *columns = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            packed["key"], packed["fold"] = key.view(np.uint64), fold
            packed["bins"] = 2 * forests.bins(columns) + label.astype(np.uint8)[:, None]  # with the label as last bit
            yield pa.RecordBatch.from_pydict({"rows": pa.array([packed.tobytes()], pa.binary())})

    packed = checkpointed(known.select(F.xxhash64(key, F.lit(seed)), fold, label, *names).mapInArrow(pack, "rows binary"))
    chance = np.cumsum([math.exp(-rate) * rate ** k / math.factorial(k) for k in range(16)])
    draws = np.searchsorted(chance, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)
    odd = rng.integers(1 << 63, size=size[0], dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    few = math.ceil(math.sqrt(len(names)))
    split = np.ones((size[0], 1), bool)
    for level in range(depth):
        first, width = 2 ** level - 1, 2 ** level
        tried = rng.random((size[0], width, len(names))).argsort(axis=-1)[..., :few]

        def count(batches):
            sums = np.zeros((size[0], width * few * BINS * 2), np.int64)
            for block in _blocks(batches, layout):
                labelled, key, fold = (np.ascontiguousarray(block[c]).ravel() for c in ("bins", "key", "fold"))
                bins = labelled >> 1
                for left_out in range(folds):
                    seen = np.flatnonzero(fold != left_out)
                    keys = key[seen]
                    seen *= len(names)
                    for tree in range(left_out * trees, (left_out + 1) * trees):
                        drawn = draws.take((keys * odd[tree] >> np.uint64(48)).view(np.int64))
                        taken = np.flatnonzero(drawn)
                        start, weight = seen.take(taken), drawn.take(taken).astype(float)
                        node = forests.nodes(tree, bins, start, level) - first
                        cell = node * (few * BINS * 2)
                        for i in range(few):
                            found = np.bincount(cell + labelled.take(start + tried[tree, :, i].take(node)), weight)
                            sums[tree, i * BINS * 2:][:len(found)] += found.astype(np.int64)
            for tree in np.flatnonzero(sums.any(axis=1)):
                yield pd.DataFrame({"tree": [tree], "sums": [sums[tree].tobytes()]})

        def choose(batches):
            sums = {}
            for batch in batches:
                for tree, part in zip(batch["tree"], batch["sums"]):
                    sums[tree] = sums.get(tree, 0) + np.frombuffer(part, np.int64)
            for tree, total in sums.items():
                found = best_splits(total.reshape(width, few, BINS, 2), tried[tree], least)
                yield pd.DataFrame({"tree": tree, "node": np.arange(width), **dict(zip(("feature", "highest", "left", "right"), found))})

        found = (packed.mapInPandas(count, "tree int, sums binary").repartition("tree")
                 .mapInPandas(choose, "tree int, node int, feature int, highest int, left double, right double").toPandas())
        tree, node = found["tree"].to_numpy(), found["node"].to_numpy()
        parts = split[tree, node] & (found["highest"].to_numpy() < BINS)  # what was not split once stays whole
        split = np.zeros((size[0], 2 * width), bool)
        node_id = node + first
        forests.feature[tree[parts], node_id[parts]] = found["feature"].to_numpy()[parts]
        forests.highest[tree[parts], node_id[parts]] = found["highest"].to_numpy()[parts]
        below = np.repeat(forests.share[:, first:first + width], 2, axis=1)
        for side, name in enumerate(("left", "right")):
            share = found[name].to_numpy()
            below[tree[parts], 2 * node[parts] + side] = share[parts]
            split[tree[parts], 2 * node[parts] + side] = True
        forests.share[:, 2 * first + 1:2 * first + 1 + 2 * width] = below
    return forests


def _blocks(batches, layout: np.dtype):
    """Packed rows in blocks that are large enough to be counted at once."""
    waiting, size = [], 0
    for batch in batches:
        for part in batch["rows"]:
            waiting.append(np.frombuffer(part, layout))
            size += len(waiting[-1])
            if size >= BLOCK:
                yield np.concatenate(waiting)
                waiting, size = [], 0
    if waiting:
        yield np.concatenate(waiting)
