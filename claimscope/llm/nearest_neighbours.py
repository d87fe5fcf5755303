"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree halves the space again and again by the plane between two random
vectors.  The planes are fitted on a bounded sample; every vector is then
routed to one leaf per tree.  A query walks all trees through one priority
queue, nearest side first, and collects leaves until they hold enough vectors.
The candidates in those leaves are ranked by their exact distance.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.embedding_duplicates import usable
from claimscope.llm.samples import uniform
from claimscope.session import checkpointed


@dataclass
class Forest:
    """Planes by tree and node; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    normals: np.ndarray
    offsets: np.ndarray
    depth: int

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, depth: int, seed: int = 0) -> "Forest":
        draw = np.random.default_rng(seed)
        inner = 2 ** depth - 1
        forest = cls(np.zeros((trees, inner, sample.shape[1])), np.zeros((trees, inner)), depth)
        for tree in range(trees):
            inside = {0: np.arange(len(sample))}
            for node in range(inner):
                own = inside.pop(node)
                pair = sample[draw.permutation(own)[:2]]
                normal = pair[0] - pair[1] if len(pair) == 2 else np.zeros(sample.shape[1])
                if not normal.any():
                    normal = draw.standard_normal(sample.shape[1])
                normal /= np.linalg.norm(normal)
                along = sample[own] @ normal
                offset = np.median(along) if len(own) else 0.0
                forest.normals[tree, node], forest.offsets[tree, node] = normal, offset
                inside[2 * node + 1], inside[2 * node + 2] = own[along <= offset], own[along > offset]
        return forest

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree, numbered over the whole forest."""
        trees, inner = self.offsets.shape
        found = np.empty((len(vectors), trees), np.int64)
        for tree in range(trees):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", vectors, self.normals[tree, node]) > self.offsets[tree, node]
                node = 2 * node + 1 + side
            found[:, tree] = node - inner + tree * (inner + 1)
        return found

    def search(self, query: np.ndarray, sizes: np.ndarray, enough: float) -> list[int]:
        """Leaves in the order of the shared queue until they hold ``enough`` vectors.

        A node's turn is the smallest margin by which the query lies on the
        node's side of the planes above it.
        """
        trees, inner = self.offsets.shape
        margins = self.normals @ query - self.offsets
        queue = [(-math.inf, tree, 0) for tree in range(trees)]
        found, held = [], 0
        while queue and held < enough:
            turn, tree, node = heapq.heappop(queue)
            if node >= inner:
                found.append(node - inner + tree * (inner + 1))
                held += sizes[found[-1]]
                continue
            margin = margins[tree, node]
            heapq.heappush(queue, (max(turn, margin), tree, 2 * node + 1))
            heapq.heappush(queue, (max(turn, -margin), tree, 2 * node + 2))
        return found


def _nearest_in_block(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of one block for every query, among the leaves that the query visits."""
    vectors, ids, leaf = np.stack(rows["vector"]).astype(float), rows["id"].to_numpy(), rows["leaf"].to_numpy()
    squares, found = np.einsum("ij,ij->i", vectors, vectors), []
    for query_id, vector, visits in zip(queries["query_id"], queries["vector"], queries["visits"]):
        near = np.flatnonzero(np.isin(leaf, visits) & (ids != query_id))
        if not len(near):
            continue
        vector = np.asarray(vector, float)
        rough = squares[near] - 2 * (vectors[near] @ vector)
        if len(near) > k:  # rounding can't hide a neighbour: all within a margin are measured exactly
            limit = np.partition(rough, k - 1)[k - 1]
            near = near[rough <= limit + 1e-9 * (abs(limit) + vector @ vector + squares[near].max())]
        exact = np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))
        best = np.lexsort((ids[near], exact))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "id": ids[near][best], "score": exact[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})


def _near_rows(rows: DataFrame, queries: DataFrame, total: int, k: int, trees: int, leaf_rows: int,
               max_sample: int, search_share: float, block_rows: int) -> DataFrame:
    """``(query_id, id, score)`` with the ``k`` nearest of each block, for ``total`` rows whose vectors have one length."""
    vector_type = dict(rows.dtypes)["vector"]
    drawn = (rows.where(uniform("id") < 2 * max_sample / total).orderBy(uniform("id"), "id")
             .limit(max_sample).toArrow().to_pandas())
    # deep enough for leaves of leaf_rows, but with at least 8 sampled rows in each
    depth = max(0, min(math.ceil(math.log2(max(1, total / leaf_rows))), int(math.log2(max(1, len(drawn) / 8)))))
    forest = Forest.fit(np.stack(drawn["vector"]).astype(float), trees, depth)

    def count(batches):
        for batch in batches:
            if len(batch):
                leaf, n = np.unique(forest.leaves(np.stack(batch["vector"]).astype(float)), return_counts=True)
                yield pd.DataFrame({"leaf": leaf, "n": n})

    counted = rows.mapInPandas(count, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n")).toPandas()
    sizes = np.zeros(trees * 2 ** depth, np.int64)
    sizes[counted["leaf"]] = counted["n"]
    # neighbouring leaves of a tree share a block; a block with too many rows is cut into parts
    width = 2 ** max(0, min(depth, int(math.log2(max(1, block_rows * 2 ** depth / max(1, total))))))
    parts = np.maximum(1, -(-sizes.reshape(-1, width).sum(axis=1) // block_rows))

    def place_rows(batches):
        for batch in batches:
            if len(batch):
                for leaf in forest.leaves(np.stack(batch["vector"]).astype(float)).T:
                    block = leaf // width
                    yield batch.assign(leaf=leaf, block=block, part=batch["id"].to_numpy() % parts[block])

    def place_queries(batches):
        for batch in batches:
            found = []
            for query_id, vector in zip(batch["query_id"], batch["vector"]):
                visits = np.array(forest.search(np.asarray(vector, float), sizes, search_share * total))
                for block in np.unique(visits // width):
                    found += [(query_id, vector, visits[visits // width == block], block, part)
                              for part in range(parts[block])]
            yield pd.DataFrame(found, columns=["query_id", "vector", "visits", "block", "part"])

    placed = rows.mapInPandas(place_rows, f"id long, vector {vector_type}, leaf long, block long, part long")
    asked = queries.mapInPandas(
        place_queries, f"query_id long, vector {vector_type}, visits array<long>, block long, part long")
    return (placed.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
            .applyInPandas(lambda left, right: _nearest_in_block(left, right, k) if len(left) and len(right)
                           else pd.DataFrame({"query_id": [], "id": [], "score": []}),
                           "query_id long, id long, score double"))


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, k: int = 10, trees: int = 16,
                       leaf_rows: int = 400, max_sample: int = 20000, search_share: float = 1.5,
                       block_rows: int = 20000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for every query: ``query_id``, ``rank`` from 1, the id and ``score``.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id, and a query never finds its own id.  ``queries`` has the columns
    of ``embeddings``.  Null, zero and non-finite vectors take no part, and
    only vectors of one length are compared: each length has a forest of its own.
    Repeated rows count once.

    The planes come from at most ``max_sample`` rows, but every row is indexed.
    ``search_share`` is how many vectors a query's leaves hold, summed over the
    trees, as a multiple of all vectors.  1.5 finds about 98 of 100 true neighbours
    even among unrelated random vectors; clustered ones need far less.  A task
    holds about ``block_rows`` vectors at a time.
    """
    def taken(frame: DataFrame, name: str) -> DataFrame:
        return frame.where(usable(F.col(vector_col))).select(
            F.col(id_col).alias(name), F.col(vector_col).alias("vector")).distinct()

    # of equal vectors only the k + 1 smallest ids can be among anyone's k nearest
    alike = Window.partitionBy("vector").orderBy("id")
    rows = checkpointed(taken(embeddings, "id").withColumn("copy", F.row_number().over(alike))
                        .where(F.col("copy") <= k + 1).select("id", "vector"))
    totals = rows.groupBy(F.size("vector").alias("length")).count().collect()
    if not totals:
        return embeddings.sparkSession.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    asked = taken(queries, "query_id")
    near = reduce(DataFrame.unionByName, [
        _near_rows(rows.where(F.size("vector") == length), asked.where(F.size("vector") == length), total,
                   k, trees, leaf_rows, max_sample, search_share, block_rows) for length, total in sorted(totals)])
    near = near.groupBy("query_id", "id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
