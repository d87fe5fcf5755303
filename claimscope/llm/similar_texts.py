"""Texts that share most of their word shingles, by Bayesian candidate pruning.

Every text gets MinHash values.  Texts that agree on all values of a band are
compared value by value: after each step the pair is dropped once the posterior
probability that its Jaccard similarity reaches the threshold falls below a
tolerance.  Surviving pairs tie texts into small groups, and inside a group the
similarity of every pair is computed exactly from the whole texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.llm.groups import compare_within_groups, connected_components, spanning_edges
from claimscope.llm.text import mix64, shingle_hashes
from claimscope.session import checkpointed

BANDS, BAND_ROWS = 32, 6  # a pair at 0.8 misses every band once in 17,000
STEP = 32  # MinHash values compared at a time
_draw = np.random.default_rng(11)
FACTORS = _draw.integers(0, 2 ** 32, BANDS * BAND_ROWS, np.uint32) | np.uint32(1)
OFFSETS = _draw.integers(0, 2 ** 32, BANDS * BAND_ROWS, np.uint32)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingles."""
    least = np.full(len(FACTORS), 2 ** 32 - 1, np.uint32)
    for start in range(0, len(shingles), 2048):
        part = (shingles[start:start + 2048] >> np.uint64(32)).astype(np.uint32)
        np.minimum(least, (part * FACTORS[:, None] + OFFSETS[:, None]).min(axis=1), out=least)
    return least


def fewest_matches(threshold: float, tolerance: float) -> list[int]:
    """For each step, the matches below which a pair is dropped.

    The prior of the similarity is uniform.  One byte of each value is
    compared, so unequal values match once in 256.
    """
    similarity = np.linspace(0, 1, 2001)
    match = similarity + (1 - similarity) / 256
    needed = []
    for seen in range(STEP, BANDS * BAND_ROWS + 1, STEP):
        for matches in range(seen + 1):
            log = matches * np.log(match) + (seen - matches) * np.log(np.maximum(1 - match, 1e-300))
            posterior = np.exp(log - log.max())
            if posterior[similarity >= threshold].sum() >= tolerance * posterior.sum():
                needed.append(matches)
                break
    return needed


def surviving_pairs(left: np.ndarray, right: np.ndarray | None, needed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs that no step drops; ``right`` is ``None`` for the pairs inside ``left``."""
    other = left if right is None else right
    rows, columns = np.triu_indices(len(left), 1) if right is None else np.indices((len(left), len(other))).reshape(2, -1)
    matches = np.zeros(len(rows), np.int64)
    for step, fewest in enumerate(needed):
        part = slice(step * STEP, (step + 1) * STEP)
        matches += (left[rows, part] == other[columns, part]).sum(axis=1)
        alive = matches >= fewest
        rows, columns, matches = rows[alive], columns[alive], matches[alive]
    return rows, columns


def jaccard(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Exact similarity of every left set with every right set."""
    sizes = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])
    every, place, count = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in [*left, *right]])
    shared = np.cumsum(count > 1) - 1  # shingles of one set alone don't count
    keep = count[place] > 1
    owner, place = owner[keep], shared[place[keep]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    both = np.zeros(sizes.shape, np.float32)
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
        lo, hi = np.searchsorted(place, [start, start + 4096])
        holds = np.zeros((len(left) + len(right), 4096), np.float32)
        holds[owner[lo:hi], place[lo:hi] - start] = 1
        both += holds[:len(left)] @ holds[len(left):].T
    return both / (sizes - both)


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Names a row by its id and text, also where the id is null or belongs to several texts."""
    return F.xxhash64(F.col(id_col).cast("long"), F.col(text_col))


def similar_texts(documents: DataFrame, threshold: float = 0.8, width: int = 5, tolerance: float = 1e-4,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``class_id``, ``n_links``, ``kept`` and ``row_key``, beside the id (an integer).

    Two texts link when the Jaccard similarity of their sets of ``width``-word
    shingles reaches ``threshold``; ``n_links`` counts a document's links.  A
    class is what links connect, named by its smallest id, which is the row
    kept.  A class without any id has a null name, and one of its texts is kept.
    Rows that are equal in id and text share their ``row_key``.  Texts with equal sets are compared once and counted with their
    number.  Null texts and texts without a word link with nothing.
    """
    def sketch(batches):
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_hashes(text, width)
                if not len(shingles):
                    rows.append((None, None, None, 0))
                    continue
                least = min_hashes(shingles)
                bands = np.arange(BANDS, dtype=np.uint64)
                for k in range(BAND_ROWS):
                    bands = mix64(bands * np.uint64(31) + least[k::BAND_ROWS])
                key = np.array([len(shingles), mix64(shingles).sum(), (shingles * shingles).sum()], np.uint64)
                rows.append((key.tobytes(), (mix64(least.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8).tobytes(),
                             bands.view(np.int64), len(shingles)))
            yield pd.DataFrame(rows, columns=["key", "signature", "bands", "load"]).assign(
                id=batch["id"].to_numpy(), doc=batch["doc"].to_numpy())[["id", "doc", "key", "signature", "bands", "load"]]

    # "id" names a row from here on, and "doc" is the document's own id, which passes pandas as
    # text because a null beside it would turn numbers into floats
    texts = documents.select(row_key(id_col, text_col).alias("id"), F.col(id_col).cast("long").cast("string").alias("doc"),
                             F.col(text_col).alias("text"))
    sketches = checkpointed(
        texts.mapInPandas(sketch, "id long, doc string, key binary, signature binary, bands array<long>, load long")
        .withColumn("doc", F.col("doc").cast("long")))
    distinct = checkpointed(
        sketches.where("key IS NOT NULL").groupBy("key")
        .agg(F.min(F.struct(F.isnull("doc").alias("nameless"), "doc", "id", "signature", "bands", "load")).alias("first"),
             F.count("*").alias("copies"))
        .select("key", "copies", "first.*"))

    banded = distinct.select("id", F.explode("bands").alias("band"))
    # bands with the same members, which similar texts have many of, are compared once
    shared = (banded.groupBy("band").agg(F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members"))
              .where("n > 1").groupBy("n", "members").agg(F.min("band").alias("band")))
    members = banded.join(shared.select("band"), "band").join(distinct.select("id", "signature"), "id")
    needed = fewest_matches(threshold, tolerance)

    def matrix(frame):
        return np.frombuffer(b"".join(frame["signature"]), np.uint8).reshape(len(frame), -1)

    def candidates(left, right):
        rows, columns = surviving_pairs(matrix(left), None if right is None else matrix(right), needed)
        return spanning_edges(left["id"].to_numpy(), (left if right is None else right)["id"].to_numpy(), rows, columns)

    groups = connected_components(compare_within_groups(members, "band", "id", candidates, "a long, b long"))

    def split(batches):
        for batch in batches:
            yield batch.assign(shingles=[shingle_hashes(t, width).view(np.int64) for t in batch["text"]]).drop(columns="text")

    grouped = groups.join(distinct.select("id", "copies", "load"), F.col("node") == F.col("id")).drop("node")
    inside = (texts.drop("doc").join(grouped.drop("load"), "id")
              .select("id", "component", "copies", "text").dropDuplicates(["id"])
              .mapInPandas(split, "id long, component long, copies long, shingles array<long>"))

    def verify(left, right):
        other = left if right is None else right
        near = jaccard(list(left["shingles"]), list(other["shingles"])) >= threshold - 1e-6
        a, b = left["id"].to_numpy(), other["id"].to_numpy()
        near &= a[:, None] != b
        found = [pd.DataFrame({"a": a, "b": a, "n": near @ other["copies"].to_numpy()}),
                 spanning_edges(a, b, *np.nonzero(near)).assign(n=0)]
        if right is not None:
            found.append(pd.DataFrame({"a": b, "b": b, "n": left["copies"].to_numpy() @ near}))
        return pd.concat(found)

    verified = checkpointed(
        compare_within_groups(inside, "component", "id", verify, "a long, b long, n long", block=256, loads=grouped))
    classes = connected_components(verified.select("a", "b"))
    links = verified.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    leaders = (classes.join(distinct.select("id", "doc", "nameless"), F.col("node") == F.col("id"))
               .groupBy("component").agg(F.min(F.struct("nameless", "doc", "id")).alias("leader")))
    named = (distinct.select("key", "id", "nameless", "doc", "copies").join(links, "id", "left")
             .join(classes.join(leaders, "component"), F.col("id") == F.col("node"), "left")
             .select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("leader", F.struct("nameless", "doc", "id")).alias("leader")))
    return (sketches.select("id", "doc", "key").join(named, "key", "left")
            .select(F.col("doc").alias(id_col),
                    F.when(F.col("leader").isNull(), F.col("doc")).otherwise(F.col("leader.doc")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce(F.col("leader.id") == F.col("id"), F.lit(True)).alias("kept"),
                    F.col("id").alias("row_key")))
