"""Quantiles that scale to groups and tables of any size.

Exact quantiles are linearly interpolated (the position ``(n - 1) * p`` between
order statistics, as pandas and DuckDB's ``quantile_cont`` define it) without
gathering a group's values in one task:

1. One aggregation finds sizes and approximate values a few thousandths of a
   rank on either side of every wanted probability (``percentile_approx``, whose
   rank error is bounded by ``n / accuracy``).
2. One aggregation counts, for each of these brackets, the rows below it and on
   its two borders, with the nearest value outside.  Only the few rows strictly
   inside a bracket are taken out and counted by value.
3. A running count over those few values locates the two order statistics
   around the wanted position, which are interpolated.

The brackets are three times as wide as the sketch's error, so a wanted order
statistic lies inside or, in small groups, right beside its bracket.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _join_keys(left: DataFrame, right: DataFrame, gkeys, how: str = "inner",
               extra=None) -> DataFrame:
    """Join on the group keys with NULL matching NULL; keeps the left key columns."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in gkeys],
                           *[c for c in right.columns if c not in gkeys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in gkeys]
    if extra is not None:
        cond.append(extra(left, renamed))
    on = reduce(lambda a, b: a & b, cond) if cond else F.lit(True)
    return left.join(renamed, on, how).drop(*[f"_r_{k}" for k in gkeys])


def quantile_brackets(df: DataFrame, keys, value: str, probs,
                      accuracy: int = 10_000, margin: float = 3.0) -> DataFrame:
    """Per group: its size ``n`` and approximate values on both sides of each probability."""
    eps = margin / accuracy
    around = [max(0.0, p - eps) for p in probs] + [min(1.0, p + eps) for p in probs]
    v = F.col(value).cast("double")
    return df.where(v.isNotNull()).groupBy(*keys).agg(
        F.count(v).alias("n"), F.percentile_approx(v, around, accuracy).alias("brackets"))


def exact_group_quantiles(df: DataFrame, keys, value: str, probs, accuracy: int = 10_000,
                          margin: float = 3.0, brackets: DataFrame | None = None) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group.

    ``df`` rows with a NULL value are ignored.  Returns one row per group with
    the key columns, ``n`` (non-null values) and one double column ``q{i}``
    per probability in ``probs`` (in order).  NULL keys form their own group.
    ``brackets`` may hold the saved result of ``quantile_brackets``: its size is
    then known, and Spark need not shuffle ``df`` to meet it.
    """
    keys = list(keys)
    gkeys = [f"_g{j}" for j in range(len(keys))]
    probs = [float(p) for p in probs]
    m = len(probs)
    data = (df.select(*[F.col(k).alias(g) for k, g in zip(keys, gkeys)],
                      F.col(value).cast("double").alias("_v"))
            .where(F.col("_v").isNotNull()))
    if brackets is None:
        brackets = quantile_brackets(df, keys, value, probs, accuracy, margin)
    sketch = brackets.select(*[F.col(k).alias(g) for k, g in zip(keys, gkeys)], "n", F.col("brackets").alias("_b"))
    joined = _join_keys(data, sketch.select(*gkeys, "_b"), gkeys)
    counted = _count_around(joined, gkeys, [(F.col("_v"), F.col("_b")[i], F.col("_b")[m + i]) for i in range(m)])
    wanted = sketch.select(*gkeys, "n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("p"), F.lit(p).alias("share")) for i, p in enumerate(probs)])).alias("_s")).select(*gkeys, "n", "_s.*")
    found = _interpolate(wanted, counted, gkeys)
    wide = found.groupBy(*gkeys).agg(
        F.max("n").alias("n"),
        *[F.max(F.when(F.col("p") == i, F.col("q"))).alias(f"q{i}") for i in range(m)])
    return wide.select(*[F.col(g).alias(k) for g, k in zip(gkeys, keys)], "n",
                       *[f"q{i}" for i in range(m)])


def _count_around(rows: DataFrame, gkeys: list[str], targets: list) -> DataFrame:
    """How many values lie below, on and inside the bracket of each target, per group.

    A target is a value with the two ends of its bracket.  ``_side`` is 0 for the rows
    below, whose largest value is ``_w``, 1 for a value from end to end, and 2 for the rows
    above, of which only the smallest counts.
    """
    sums, lines, inside = [], [], []
    for i, (v, low, high) in enumerate(targets):
        sums += [F.count_if(v < low).alias(f"_below{i}"), F.max(F.when(v < low, v)).alias(f"_under{i}"),
                 F.count_if(v == low).alias(f"_low{i}"), F.count_if((v == high) & (low < high)).alias(f"_high{i}"),
                 F.min(low).alias(f"_from{i}"), F.min(high).alias(f"_to{i}"), F.min(F.when(v > high, v)).alias(f"_over{i}")]
        for side, w, c in ((0, f"_under{i}", F.col(f"_below{i}")), (1, f"_from{i}", F.col(f"_low{i}")), (1, f"_to{i}", F.col(f"_high{i}")),
                           (2, f"_over{i}", F.when(F.col(f"_over{i}").isNotNull(), 1).otherwise(0).cast("long"))):
            lines.append(F.struct(F.lit(i).alias("_p"), F.lit(side).alias("_side"), F.col(w).alias("_w"), c.alias("_c")))
        inside.append(F.when((v > low) & (v < high), F.struct(F.lit(i).alias("_p"), v.alias("_w"))))
    ends = rows.groupBy(*gkeys).agg(*sums).select(*gkeys, F.inline(F.array(*lines))).where("_c > 0")
    between = (rows.select(*gkeys, F.inline(F.array_compact(F.array(*inside)))).groupBy(*gkeys, "_p", "_w")
               .agg(F.count("*").alias("_c")).withColumn("_side", F.lit(1)))
    return ends.unionByName(between)


def _interpolate(wanted: DataFrame, counted: DataFrame, gkeys: list[str]) -> DataFrame:
    """The quantile ``q`` of each wanted ``share`` of ``n`` values, from the counts around it."""
    ranked = counted.withColumn("_cum", F.sum("_c").over(Window.partitionBy(*gkeys, "_p").orderBy("_side", "_w")))
    position = (F.col("n") - 1) * F.col("share")
    placed = wanted.withColumns({"k": F.floor(position).cast("long"), "f": position - F.floor(position)})
    located = _join_keys(placed, ranked, gkeys, extra=lambda left, right: left["p"] == right["_p"])
    start = F.col("_cum") - F.col("_c")   # rank of the first row counted here
    end = F.col("_cum")                   # one past the last

    def holds(rank):
        """Whether ``_w`` is the value of this rank: below the bracket, only that of the last row."""
        return F.when(F.col("_side") == 0, rank == end - 1).otherwise((start <= rank) & (rank < end))

    next_rank = F.least(F.col("k") + 1, F.col("n") - 1)
    picked = located.groupBy(*gkeys, "n", "p", "f").agg(
        F.min(F.when(holds(F.col("k")), F.col("_w"))).alias("_vk"),
        F.min(F.when(holds(next_rank), F.col("_w"))).alias("_vk1"))
    return picked.select(*gkeys, "n", "p", (F.col("_vk") + (F.col("_vk1") - F.col("_vk")) * F.col("f")).alias("q"))


def approx_group_quantiles(df: DataFrame, keys, value: str, probs,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group (values taken from the data).

    The rank of each returned value is within ``n / accuracy`` of the exact
    rank; one aggregation with bounded memory per group.
    """
    probs = [float(p) for p in probs]
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), probs, accuracy).alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])
