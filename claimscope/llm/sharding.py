"""Shards of nearly equal size by sampled splitters.

Rows get a sort key from their text, so equal texts stand together.  A sample
of keys, drawn in proportion to size, is cut at its quantiles into many narrow
key ranges; ranges that still turn out overfull are cut again by a sample of
their own.  The ranges are then dealt to the shards, largest first.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.samples import uniform

RANGES_PER_SHARD = 32  # at least
LARGEST_RANGE = 1 << 30  # bytes; one task orders a range
SAMPLES_PER_RANGE = 8
OVERFULL = 4  # times the mean range
ROUNDS = 3  # of cutting overfull ranges


def _sample_keys(rows: DataFrame, size: int, total: int) -> list[float]:
    """``size`` keys drawn without replacement, each in proportion to its row's size, out of ``total`` bytes."""
    turn = -F.log(1 - uniform("__key", F.lit("draw"))) / F.col("size")
    # about one row in total / size bytes has its turn before size / total, so this keeps
    # twice the rows wanted; a limit alone would gather that many from every task
    drawn = rows.select("__key", turn.alias("turn")).where(F.col("turn") < 2 * size / max(1, total))
    return sorted(r[0] for r in drawn.orderBy("turn", "__key").limit(size).select("__key").collect())


def _in_ranges(rows: DataFrame, splitters: list[float]) -> DataFrame:
    edges = [float("-inf"), *splitters, float("inf")]
    return Bucketizer(splits=edges, inputCol="__key", outputCol="__range").transform(rows)


def _deal(ranges: pd.DataFrame, shards: int) -> pd.DataFrame:
    """Give each range, largest first, to the shard with the fewest bytes so far."""
    ranges = ranges.sort_values(["bytes", "__range"], ascending=[False, True], ignore_index=True)
    load = [(0, 0, shard) for shard in range(shards)]
    dealt = []
    for n_bytes, n_rows in zip(ranges["bytes"], ranges["rows"]):
        full, slots, shard = heapq.heappop(load)
        dealt.append((shard, slots))
        heapq.heappush(load, (full + int(n_bytes), slots + int(n_rows), shard))
    ranges[["shard", "first"]] = pd.DataFrame(dealt, columns=["shard", "first"], dtype="int64")
    return ranges


def shard_by_size(documents: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    ``size`` is the text's length in UTF-8 bytes plus 16 for the row; a null
    text has length 0.  Every row is kept, repeated ones too.  The bytes of two
    shards differ by about one range or one large text.  Only rows equal in both id and
    text can't be separated into different ranges.  Columns of the added names
    are replaced.
    """
    spread = F.xxhash64(F.col(id_col), F.lit("row")).bitwiseAND((1 << 20) - 1)
    rows = documents.withColumns({
        "size": F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 16,
        # 32 bits of the text and 20 of the id, which a double holds exactly
        "__key": (F.shiftleft(F.xxhash64(text_col).bitwiseAND((1 << 32) - 1), 20) + spread).cast("double"),
    })
    total = rows.agg(F.sum("size")).first()[0] or 0
    count = max(shards * RANGES_PER_SHARD, total // LARGEST_RANGE)
    sample = _sample_keys(rows, count * SAMPLES_PER_RANGE, total)
    splitters = sorted(set(sample[SAMPLES_PER_RANGE // 2::SAMPLES_PER_RANGE])) or [0.0]
    for attempt in range(ROUNDS + 1):
        # one row per range, so a few thousand numbers reach the driver
        ranges = (_in_ranges(rows, splitters).groupBy("__range")
                  .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"),
                       F.count_distinct("__key").alias("keys") if attempt else F.lit(2).alias("keys"))
                  .toPandas())
        mean = total / count
        overfull = ranges[(ranges["bytes"] > OVERFULL * mean) & (ranges["rows"] > 1) & (ranges["keys"] > 1)]
        if overfull.empty or attempt == ROUNDS:
            break
        inside = _in_ranges(rows, splitters).where(F.col("__range").isin(overfull["__range"].tolist()))
        held = int(overfull["bytes"].sum())
        extra = _sample_keys(inside, int(held / mean + 1) * SAMPLES_PER_RANGE, held)
        splitters = sorted({*splitters, *extra[::SAMPLES_PER_RANGE]})
    dealt = _deal(ranges, shards)[["__range", "shard", "first"]]
    plan = documents.sparkSession.createDataFrame(dealt, "__range double, __shard int, __first long")
    order = Window.partitionBy("__range").orderBy("__key", id_col)
    return (_in_ranges(rows, splitters)
            .withColumn("__place", F.row_number().over(order) - 1)
            .join(F.broadcast(plan), "__range")
            .withColumns({"shard": F.col("__shard"), "slot": F.col("__first") + F.col("__place")})
            .drop("__range", "__key", "__place", "__shard", "__first"))
