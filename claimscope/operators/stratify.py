"""Seeded stratified split and folds with exact per-class quotas.

Each row gets a 64-bit hash of (seed, id); rows are ordered by that hash
within their class.  The first ``round(share * n_class)`` rows of a class go
to validation, the rest to fitting, and fitting rows are dealt into folds by
their rank modulo the fold count.  The assignment depends only on the ids and
the seed, never on partitioning.

Ranks come from buckets of the hash's top bits: one small aggregation counts
rows per (class, bucket), a running sum over that small table gives each
bucket's offset, and rows are ranked only within their (class, bucket).  No
window ever spans a whole class, so a class holding most of the rows is still
ranked by thousands of tasks.  The bucket count grows with the table (about
the square root of its rows), so neither the running sum over buckets nor any
single bucket holds more than a few million rows.  Buckets are the hash's top
bits, so the ranks do not depend on how many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_BUCKET_BITS = 12
MAX_BUCKET_BITS = 32


def bucket_bits_for(rows: int) -> int:
    """Hash bits per bucket so buckets and rows per bucket both stay near sqrt(rows)."""
    half = (max(int(rows), 1).bit_length() + 1) // 2
    return min(max(half, MIN_BUCKET_BITS), MAX_BUCKET_BITS)


def class_ranks(df: DataFrame, id_col: str, label_col: str, seed: int = 42,
                bucket_bits: int | None = None) -> DataFrame:
    """Add ``_rank`` (0-based, within the label by hash order) and ``_class_n``.

    ``bucket_bits`` defaults to a value sized from the row count of ``df``.
    """
    if bucket_bits is None:
        bucket_bits = bucket_bits_for(df.count())
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    hashed = df.withColumns({
        "_h": h,
        "_bucket": F.shiftrightunsigned(h, 64 - bucket_bits),
    })
    counts = hashed.groupBy(label_col, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    by_label = Window.partitionBy(label_col).orderBy("_bucket")
    offsets = counts.select(
        label_col, "_bucket",
        (F.sum("_bn").over(by_label) - F.col("_bn")).alias("_offset"),
        F.sum("_bn").over(Window.partitionBy(label_col)).alias("_class_n"))
    # unsigned order of the hash: bucket first, then the signed value within it
    in_bucket = Window.partitionBy(label_col, "_bucket").orderBy("_h", id_col)
    ranked = (hashed.join(offsets, [label_col, "_bucket"])
              .withColumn("_rank", F.col("_offset") + F.row_number().over(in_bucket) - 1))
    return ranked.drop("_h", "_bucket", "_offset")


def stratified_split(df: DataFrame, id_col: str = "Index", label_col: str = "C",
                     validation_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' or 'validation') with per-class validation quotas."""
    ranked = class_ranks(df, id_col, label_col, seed)
    quota = F.round(F.col("_class_n") * F.lit(validation_share))
    return (ranked.withColumn("split", F.when(F.col("_rank") < quota, F.lit("validation"))
                              .otherwise(F.lit("train")))
            .drop("_rank", "_class_n"))


def stratified_split_with_folds(df: DataFrame, id_col: str = "Index", label_col: str = "C",
                                validation_share: float = 0.2, folds: int = 3,
                                seed: int = 42) -> DataFrame:
    """Add ``split`` and, for fitting rows, ``fold`` in [0, folds); NULL for validation.

    Within each class the fold sizes differ by at most one.
    """
    ranked = class_ranks(df, id_col, label_col, seed)
    quota = F.round(F.col("_class_n") * F.lit(validation_share)).cast("long")
    is_val = F.col("_rank") < quota
    return (ranked.withColumns({
        "split": F.when(is_val, F.lit("validation")).otherwise(F.lit("train")),
        "fold": F.when(~is_val, F.pmod(F.col("_rank") - quota, F.lit(folds))).cast("int"),
    }).drop("_rank", "_class_n"))
