"""Work on all pairs within groups without a task ever holding a whole large group.

A group is cut into blocks of bounded size, and every pair of blocks becomes a
unit of work of its own.  Small groups are one unit, and many of them share a
task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.session import checkpointed

UNIT = ["__group", "__row_block", "__column_block"]


def compare_within_groups(members: DataFrame, group: str, member: str, compare: Callable, schema: str,
                          block: int = 512, loads: DataFrame | None = None, most: int = 1 << 21) -> DataFrame:
    """Run ``compare(left, right)`` on pandas frames that together cover every pair of members once.

    ``members`` has one row per group and member.  ``right`` is ``None`` when
    all pairs inside ``left`` are meant; else every row of ``left`` meets every
    row of ``right``.  ``compare`` returns a frame of ``schema`` or ``None``.
    Each frame has about ``block`` rows at most; groups of one member are left out.

    Members that can be large need ``loads``: one row per group and member with
    its size as ``load``.  A frame then holds a load of about ``most``, or one
    larger member.  Groups are measured on ``loads`` without making the members.
    """
    sized = members.withColumn("load", F.lit(0)) if loads is None else loads
    sizes = (sized.groupBy(F.col(group).alias("__group"))
             .agg(F.count("*").alias("__size"), F.sum("load").alias("__load")).where("__size > 1"))
    blocks = F.ceil(F.greatest(F.col("__size") / block, F.least(F.col("__load") / most, F.col("__size"))))
    own = F.pmod(F.xxhash64(member), blocks)
    placed = (members.join(sizes, F.col(group) == F.col("__group"))
              .withColumn("__block", own)
              .withColumn("__other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
              .withColumn("__row_block", F.least("__block", "__other"))
              .withColumn("__column_block", F.greatest("__block", "__other"))
              .drop("__size", "__load", "__other"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for unit in _units(batches):
            row_block, column_block = unit["__row_block"].iat[0], unit["__column_block"].iat[0]
            if row_block == column_block:
                found = compare(unit, None)
            else:
                left = unit["__block"] == row_block
                found = compare(unit[left], unit[~left])
            if found is not None and len(found):
                yield found

    return placed.repartition(*UNIT).sortWithinPartitions(*UNIT).mapInPandas(run, schema)


def _units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Split sorted batches where the unit changes, joining a unit that spans batches."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[UNIT].to_numpy()
        starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(batch)]
        if rest and not (rest[-1][UNIT].iloc[-1].to_numpy() == keys[0]).all():
            yield pd.concat(rest, ignore_index=True)
            rest = []
        for start, end in zip(starts[:-1], starts[1:]):
            if end == len(batch):
                rest.append(batch.iloc[start:end])
            elif rest:
                yield pd.concat([*rest, batch.iloc[start:end]], ignore_index=True)
                rest = []
            else:
                yield batch.iloc[start:end]
    if rest:
        yield pd.concat(rest, ignore_index=True)


def spanning_edges(left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> pd.DataFrame:
    """Edges ``(a, b)``, fewer than there are nodes, that connect what the given links connect.

    ``rows`` and ``columns`` are positions of linked members in ``left`` and ``right``.
    """
    a, b = left[rows], right[columns]
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = places[:len(a)], places[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            break
    inner = np.flatnonzero(root != np.arange(len(nodes)))
    return pd.DataFrame({"a": nodes[inner], "b": nodes[root[inner]]})


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The
    number of rounds grows with the logarithm of the longest chain.  Each round is
    written to the checkpoint folder, so a lost executor costs one round.
    """
    now, seen = checkpointed(edges.where("a != b").select("a", "b").distinct()), None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .where("a != b").distinct())
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (down.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a != b").distinct())
        now = checkpointed(smaller)
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    members = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
