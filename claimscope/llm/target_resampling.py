"""Draw the documents that resemble a target collection, by importance resampling.

Runs of one to ``width`` words are hashed into buckets.  A bucket gains by how much
more common it is in the target than in the corpus; a document's weight is the
mean gain of its features, and noise from a hash of its id turns the largest
sums into a draw without replacement.

Texts stay in Arrow's columns throughout: one kernel each to lower, to split and
to number the words of a batch.  Neighbouring word numbers are paired into longer
features, each distinct one is hashed once, and gains are looked up and summed
per text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.session import checkpointed

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The numbered words of all texts in order, and where each text's begin."""
    lists = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), BETWEEN_WORDS)
    words = pc.list_flatten(lists)
    filled = pc.greater(pc.binary_length(words), 0)  # texts may begin and end between words
    starts = np.concatenate(([0], np.cumsum(filled.to_numpy(zero_copy_only=False))))[lists.offsets.to_numpy()]
    return words.filter(filled).dictionary_encode(), starts


def text_features(texts: pa.Array, width: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... ``width`` words: the bucket of each, and where each text's begin."""
    words, starts = _words(texts)
    values = words.dictionary.cast(pa.binary()).to_pylist()
    word = words.indices.to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    at, feature, hashes = np.arange(len(word)), word, [zlib.crc32(v) for v in values]
    for length in range(1, width + 1):
        if length > 1:
            # a feature is the one that begins with it, a space and one more word
            fits = at + length - 1 < len(word)
            at, feature = at[fits], feature[fits]
            same = owner[at] == owner[at + length - 1]
            at, feature = at[same], feature[same]
            pairs, feature = np.unique(feature * max(len(values), 1) + word[at + length - 1], return_inverse=True)
            shorter, added = np.divmod(pairs, max(len(values), 1))
            hashes = [zlib.crc32(b" " + values[w], hashes[f]) for f, w in zip(shorter.tolist(), added.tolist())]
        bucket = np.array(hashes, np.int64)[feature] % buckets if len(feature) else np.empty(0, np.int64)
        yield bucket, np.searchsorted(owner[at], np.arange(len(texts) + 1))


def _bucket_counts(texts: DataFrame, text_col: str, width: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for bucket, _ in text_features(batch.column(0), width, buckets):
                total += np.bincount(bucket, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    # one row per bucket reaches the driver
    sums: pd.DataFrame = (texts.select(text_col).mapInArrow(count, "bucket long, n long")
                          .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(buckets, np.int64)
    counts[sums["bucket"]] = sums["n"]
    return counts


def fit_gains(documents: DataFrame, target: DataFrame, width: int = 2, buckets: int = 10_000,
              text_col: str = "text") -> np.ndarray:
    """Each bucket's gain: 1000 times the logarithm of its share in the target over that in the documents.

    Shares are smoothed by one feature a bucket, so an empty table gives even ones.
    """
    corpus, wanted = (_bucket_counts(table, text_col, width, buckets).astype(float) for table in (documents, target))
    ratio = (wanted + 1) * (corpus.sum() + buckets) / ((corpus + 1) * (wanted.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def with_importance(documents: DataFrame, gains: np.ndarray, width: int = 2, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the mean gain of a whole text's features, rounded down.

    Texts that are null or hold no word weigh 0.  Columns of these names are replaced.
    """
    def weigh(texts: pa.Array) -> pa.Array:
        n_words, n_features, total = None, np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for bucket, starts in text_features(texts, width, len(gains)):
            sums = np.concatenate(([0], np.cumsum(gains[bucket])))
            total += sums[starts[1:]] - sums[starts[:-1]]
            n_features += np.diff(starts)
            n_words = np.diff(starts) if n_words is None else n_words
        columns = [n_words, n_features, total // np.maximum(n_features, 1)]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_words", "n_features", "weight"])

    weighed = F.arrow_udf(weigh, "n_words long, n_features long, weight long")
    # without this, Spark runs it once for each field that is read
    weighed = weighed.asNondeterministic()
    return (documents.withColumn("__weighed", weighed(F.col(text_col)))
            .withColumns({c: F.col(f"__weighed.{c}") for c in ("n_words", "n_features", "weight")}).drop("__weighed"))


def draw_by_importance(weighted: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
                       id_col: str = "doc_id") -> DataFrame:
    """Add ``score`` and ``rank``: the draw of ``percent`` of all documents with ``least_words`` words or more.

    A score is the weight plus Gumbel noise from a hash of the seed and the id.  The
    highest ones are drawn and ranked from 1, ties by the smaller id; all others
    have no rank.  Rows of one id share their noise; a null id counts as empty text.
    The rows are written to the shared folder once, so pass only the columns needed.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    scored = checkpointed(weighted.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))))
    # scores are whole numbers within some ten thousands, so this table stays small at any size
    by_score = scored.where(F.col("n_words") >= least_words).groupBy("score").agg(F.count("*").alias("__n"))
    ahead = F.sum("__n").over(Window.orderBy(F.desc("score"))) - F.col("__n")
    ranges = by_score.select(F.col("score").alias("__score"), ahead.alias("__ahead"))
    wanted = F.lit(percent) * F.coalesce(by_score.agg(F.sum("__n")).scalar(), F.lit(0))
    placed = scored.join(F.broadcast(ranges), F.col("score") == F.col("__score"), "left").drop("__score")
    reached = F.coalesce((F.col("n_words") >= least_words) & ((F.col("__ahead") + 1) * 100 <= wanted), F.lit(False))
    # noise spreads the scores: one value holds under a thousandth of the documents
    within = Window.partitionBy("score").orderBy(F.asc_nulls_last(id_col), "n_features")
    rank = F.col("__ahead") + F.row_number().over(within)
    drawn = placed.where(reached).withColumn("rank", rank.cast("long"))
    drawn = drawn.withColumn("rank", F.when(F.col("rank") * 100 <= wanted, F.col("rank")))
    return drawn.unionByName(placed.where(~reached).withColumn("rank", F.lit(None).cast("long"))).drop("__ahead")
