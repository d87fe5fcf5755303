"""Table profiling: shape, types, missing values, summary statistics, correlation.

Each profile is one pass over the table with partial aggregation.  Column
statistics are one wide aggregate turned into rows with ``stack``; pairwise
correlation sums products of whole column blocks, one small set of sums per
Arrow batch, so no row is repeated for its pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
)

from claimscope.operators.quantiles import exact_group_quantiles


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    """Integer and floating columns (not booleans, not decimals of text)."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and not isinstance(f.dataType, BooleanType)
            and f.name not in exclude]


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def missing_value(df: DataFrame, name: str):
    """NULL, or NaN in a floating column."""
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if _is_floating(df, name) else c.isNull()


def present_value(df: DataFrame, name: str):
    """The column as double, NULL where missing or NaN."""
    c = F.col(name).cast("double")
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c) \
        if _is_floating(df, name) else c


def _stack(pairs, names):
    """``stack`` expression turning n (label, value...) tuples into rows."""
    body = ", ".join(", ".join(p) for p in pairs)
    return f"stack({len(pairs)}, {body}) AS ({', '.join(names)})"


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_shape(df: DataFrame) -> DataFrame:
    """Row count (repeats included) and column count."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(df.columns)).cast("int").alias("columns"))


def column_types(df: DataFrame) -> DataFrame:
    """Each column with its 1-based position and Spark simple type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column string, type string")


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NaN counts in floating columns), schema order."""
    aggs = [F.count_if(missing_value(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    pairs = [(str(i), _sql_str(c), f"_m{i}") for i, c in enumerate(df.columns)]
    return (wide.selectExpr(_stack(pairs, ["_pos", "column", "missing"]))
            .orderBy("_pos").select("column", F.col("missing").cast("long")))


def summary_stats(df: DataFrame, columns=None) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each numeric column.

    NaN and NULL are left out of every statistic.  Quartiles are exact and
    interpolated, from the long ``(column, value)`` form of the table.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    present = df.select(*[present_value(df, c).alias(f"_c{i}") for i, c in enumerate(cols)])
    aggs = []
    for i in range(len(cols)):
        v = F.col(f"_c{i}")
        aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_mean{i}"),
                 F.stddev_samp(v).alias(f"_std{i}"), F.min(v).alias(f"_min{i}"),
                 F.max(v).alias(f"_max{i}")]
    wide = present.agg(*aggs)
    pairs = [(str(i), _sql_str(c), f"_n{i}", f"_mean{i}", f"_std{i}", f"_min{i}", f"_max{i}")
             for i, c in enumerate(cols)]
    basic = wide.selectExpr(_stack(pairs, ["_pos", "column", "count", "mean", "std", "min", "max"]))
    long = present.selectExpr(_stack([(str(i), f"_c{i}") for i in range(len(cols))],
                                     ["_pos", "_v"]))
    quart = exact_group_quantiles(long, ["_pos"], "_v", [0.25, 0.5, 0.75])
    return (basic.join(quart, "_pos", "left")
            .orderBy("_pos")
            .select("column", F.col("count").cast("long"),
                    *[F.col(c).cast("double").alias(c) for c in ("mean", "std", "min")],
                    F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"),
                    F.col("max").cast("double").alias("max")))


def _pair_moments(present: DataFrame, left: list[str], right: list[str]) -> DataFrame:
    """Co-moments of every pair of a ``left`` and a ``right`` column over rows where both are present.

    Values are taken relative to their column's mean, which keeps the sums
    exact enough for columns far from zero.
    """
    columns = list(dict.fromkeys([*left, *right]))
    means = present.agg(F.struct(*[F.avg(c).alias(c) for c in columns])).scalar()
    centred = present.select(*[(F.col(c) - means[c]).alias(c) for c in columns])
    at = [[columns.index(c) for c in side] for side in (left, right)]

    def sums(batches):
        for batch in batches:
            values = batch.to_numpy(float, na_value=np.nan)
            both, extremes = [], []
            for side in at:
                held = ~np.isnan(values[:, side])
                both.append((np.where(held, values[:, side], 0.0), held.astype(float)))
            (x, in_x), (y, in_y) = both
            for own, other in ((at[0], in_y), (at[1], in_x)):
                found = np.where(np.isnan(values[:, own]), np.inf, values[:, own]), np.where(np.isnan(values[:, own]), -np.inf, values[:, own])
                extremes.append([(np.where(c[:, None] > 0, found[0], np.inf).min(axis=0, initial=np.inf),
                                  np.where(c[:, None] > 0, found[1], -np.inf).max(axis=0, initial=-np.inf)) for c in other.T])
            x_ends, y_ends = np.array(extremes[0]), np.array(extremes[1])
            a, b = np.indices((len(at[0]), len(at[1]))).reshape(2, -1)
            yield pd.DataFrame({
                "a": a, "b": b, "n": (in_x.T @ in_y).ravel(), "x": (x.T @ in_y).ravel(), "y": (in_x.T @ y).ravel(),
                "xx": ((x ** 2).T @ in_y).ravel(), "yy": (in_x.T @ y ** 2).ravel(), "xy": (x.T @ y).ravel(),
                "x_low": x_ends[b, 0, a], "x_high": x_ends[b, 1, a], "y_low": y_ends[a, 0, b], "y_high": y_ends[a, 1, b]})

    n, x, y = F.sum("n"), F.sum("x"), F.sum("y")
    parts = centred.mapInPandas(sums, "a int, b int, n double, x double, y double, xx double, yy double, xy double, "
                                      "x_low double, x_high double, y_low double, y_high double")
    return parts.groupBy("a", "b").agg(
        (F.sum("xx") - F.try_divide(x * x, n)).alias("sxx"), (F.sum("yy") - F.try_divide(y * y, n)).alias("syy"),
        (F.sum("xy") - F.try_divide(x * y, n)).alias("sxy"),
        # constancy is tested exactly: the moments of a constant column can keep
        # a rounding residue instead of 0
        (F.min("x_low") < F.max("x_high")).alias("x_varies"), (F.min("y_low") < F.max("y_high")).alias("y_varies"))


def _corr(diagonal):
    sxx, syy, sxy = F.col("sxx"), F.col("syy"), F.col("sxy")
    varies = F.coalesce(F.col("x_varies"), F.lit(False)) & F.coalesce(F.col("y_varies"), F.lit(False))
    off = F.when(varies, sxy / F.sqrt(sxx * syy))
    return F.when(diagonal, F.when(varies, F.lit(1.0))).otherwise(off)


def correlation_matrix(df: DataFrame, columns=None) -> DataFrame:
    """Pearson correlation of every ordered pair, over rows where both are present.

    Constant columns and pairs with fewer than two rows give NULL; the diagonal
    is 1 unless NULL.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    own = [f"_c{i}" for i in range(len(cols))]
    present = df.select(*[present_value(df, c).alias(k) for k, c in zip(own, cols)])
    names = df.sparkSession.createDataFrame(
        [(i, j, a, b) for i, a in enumerate(cols) for j, b in enumerate(cols)],
        "a int, b int, feature_a string, feature_b string")
    # every pair gets a row, also in an empty table
    return (names.join(_pair_moments(present, own, own), ["a", "b"], "left")
            .select("feature_a", "feature_b", _corr(F.col("a") == F.col("b")).alias("corr")))


def target_correlation(df: DataFrame, label: str, columns=None) -> DataFrame:
    """Signed correlation of each column with ``label``, highest first, NULL last.

    Computes only the label's pairs, not the whole matrix.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    present = df.select(*[present_value(df, c).alias(f"_c{i}") for i, c in enumerate(cols)],
                        present_value(df, label).alias("_y"))
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)], "a int, feature string")
    moments = _pair_moments(present, [f"_c{i}" for i in range(len(cols))], ["_y"])
    return (names.join(moments, "a", "left")
            .select("feature", _corr(F.col("feature") == F.lit(label)).alias("corr"))
            .orderBy(F.col("corr").desc_nulls_last(), F.col("feature").asc()))


def select_by_correlation(target_corr: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Features whose absolute correlation exceeds ``threshold`` (NULL never passes)."""
    return (target_corr.where(F.abs(F.col("corr")) > threshold)
            .orderBy(F.col("corr").desc_nulls_last(), F.col("feature").asc()))


def rows_fingerprint(df: DataFrame) -> str:
    """A key for the content of ``df``, independent of row order and partitioning.

    One aggregation: the row count, the XOR and a bounded sum of a 64-bit hash
    of each row's values (columns in name order).  Equal tables give equal
    keys; a changed, added or removed row changes them, barring hash
    collisions.
    """
    h = F.xxhash64(*[F.col(c) for c in sorted(df.columns)])
    r = df.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(h).alias("x"),
               F.sum(F.pmod(h, F.lit(1_000_003))).alias("s")).first()
    return f"{r['n']}:{r['x']}:{r['s']}"


def preview_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key, in key order (a top-n, not a sort)."""
    return df.orderBy(F.col(key).asc()).limit(n)


__all__ = [
    "column_types", "correlation_matrix", "null_counts", "numeric_columns", "preview_rows",
    "rows_fingerprint", "select_by_correlation", "summary_stats", "table_shape", "target_correlation",
]
