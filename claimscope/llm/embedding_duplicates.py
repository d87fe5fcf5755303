"""Near-duplicate embeddings by lattice hashing.

Several tables each project a unit vector to eight random directions and decode
the point to the nearest point of the E8 lattice, the densest packing in eight
dimensions.  Vectors in one lattice cell are compared; a vector also probes the
neighbouring cells that lie closest to it.  The cosine decides on every pair.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.llm.groups import compare_within_groups, connected_components, spanning_edges
from claimscope.llm.text import mix64
from claimscope.session import checkpointed


def _neighbour_steps() -> np.ndarray:
    """Twice the 240 shortest vectors of E8."""
    pairs = [np.bincount([i, j], [s, t], 8) for i, j in itertools.combinations(range(8), 2)
             for s in (2, -2) for t in (2, -2)]
    return np.array(pairs + [s for s in itertools.product((1, -1), repeat=8) if np.prod(s) == 1], float)


STEPS = _neighbour_steps()


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Twice the nearest E8 point of each row: the closer of its integer and half-integer candidates."""
    def even_sum(x: np.ndarray) -> np.ndarray:
        near = np.rint(x)
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(x - near)[odd].argmax(axis=1)
        near[odd, worst] += np.where(x[odd, worst] >= near[odd, worst], 1, -1)
        return near

    whole, half = even_sum(points), even_sum(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return 2 * np.where(closer[:, None], whole, half)


def _cell_names(table: int, length: int, doubled: np.ndarray) -> np.ndarray:
    """Names that only vectors of one length share."""
    name = mix64(np.full(len(doubled), length, np.uint64)) + np.uint64(table + 1)
    for k in range(8):
        name = mix64(name * np.uint64(31) + np.rint(doubled[:, k]).astype(np.int64).view(np.uint64))
    return name.view(np.int64)


def lattice_cells(vectors: np.ndarray, tables: int, probes: int, scale: float, seed: int = 0):
    """Yield ``(cell names, whether it is the vectors' own cell)`` for each table and probe."""
    draw = np.random.default_rng(seed)
    for table in range(tables):
        points = vectors @ draw.standard_normal((vectors.shape[1], 8)) * scale
        doubled = nearest_lattice_points(points)
        yield _cell_names(table, vectors.shape[1], doubled), True
        # the nearest neighbour cells lie where the leftover points furthest
        along = (2 * points - doubled) @ STEPS.T
        order = np.argpartition(-along, probes, axis=1)[:, :probes]
        for probe in range(probes):
            yield _cell_names(table, vectors.shape[1], doubled + STEPS[order[:, probe]]), False


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack(vectors.to_numpy()).astype(float)
    stacked = stacked / np.abs(stacked).max(axis=1, keepdims=True)
    return stacked / np.sqrt((stacked ** 2).sum(axis=1, keepdims=True))


def near_duplicate_embeddings(embeddings: DataFrame, threshold: float = 0.9, tables: int = 8, probes: int = 2,
                              scale: float = 0.6, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: ``n_links``, ``component_id`` and ``kept``, beside the id.

    Vectors link when their cosine reaches ``threshold``.  A component is what
    links connect, named by its smallest id, which is the row kept.  Null, zero
    and non-finite vectors link with nothing.  Equal vectors are compared once
    and counted with their number; vectors of different lengths never link.
    With the defaults, about 997 of 1000 random pairs whose cosine is exactly
    0.9 share a cell, and practically all nearer ones.  A larger ``scale``
    makes smaller cells for very large tables and needs more ``tables``.
    """
    vector = F.col(vector_col)
    rows = embeddings.select(F.col(id_col).alias("id"), F.when(usable(vector), vector).alias("vector"))
    distinct = checkpointed(rows.where("vector IS NOT NULL").groupBy("vector")
                            .agg(F.min("id").alias("id"), F.count("*").alias("copies")))

    def cells(batches):
        for batch in batches:
            for _, alike in batch.groupby(batch["vector"].str.len()):
                unit = _unit(alike["vector"])
                for name, own in lattice_cells(unit, tables, probes, scale):
                    yield pd.DataFrame({"id": alike["id"], "cell": name, "own": own})

    placed = distinct.mapInPandas(cells, "id long, cell long, own boolean")
    shared = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("own").alias("home")).where("n > 1 AND home")
    members = placed.join(shared.select("cell"), "cell").join(distinct.select("id", "vector"), "id")

    def cosines(left, right):
        right = left if right is None else right
        return _unit(left["vector"]) @ _unit(right["vector"]).T, left["id"].to_numpy(), right["id"].to_numpy()

    def link(left, right):
        cosine, a, b = cosines(left, right)
        return spanning_edges(a, b, *np.nonzero((cosine >= threshold) & (a[:, None] != b)))

    edges = compare_within_groups(members, "cell", "id", link, "a long, b long")
    components = checkpointed(connected_components(edges))

    def count(left, right):
        cosine, a, b = cosines(left, right)
        near = (cosine >= threshold) & (a[:, None] != b)
        found = [(a, near @ (left if right is None else right)["copies"].to_numpy())]
        if right is not None:
            found.append((b, left["copies"].to_numpy() @ near))
        return pd.concat([pd.DataFrame({"id": i, "n": n}) for i, n in found])

    grouped = components.join(distinct, F.col("node") == F.col("id")).drop("node")
    others = (compare_within_groups(grouped, "component", "id", count, "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")))
    named = (distinct.join(others, "id", "left").join(components, F.col("id") == F.col("node"), "left")
             .select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (rows.join(named, "vector", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
