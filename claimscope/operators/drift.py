"""How much the distribution of each column differs between two tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from claimscope.functions.columns import iso_date
from claimscope.operators.profiling import present_value
from claimscope.session import checkpointed


def _values(table: DataFrame, column: str, dates: tuple[str, ...]) -> tuple[Column, bool]:
    """A column's present values, and whether they have an order to compare by."""
    if column in dates:
        return F.unix_date(iso_date(column)).cast("double"), True
    if isinstance(table.schema[column].dataType, NumericType):
        return present_value(table, column).cast("double"), True
    return F.col(column).cast("string"), False


def distribution_drift(first: DataFrame, second: DataFrame, dates: tuple[str, ...] = (), but: tuple[str, ...] = ()) -> DataFrame:
    """For each shared column: shares of missing values in both tables, and ``drift`` from 0 (same) to 1.

    Numbers and ``dates`` (text columns holding ISO dates) are compared by the
    largest difference between their cumulative shares, other values by half the sum of
    differences of their shares.  NULL where a table has no value at all.

    Each column is read and counted by itself, so no row is repeated for its
    columns.  Ordered values are dealt to partitions by range; only the totals of
    partitions are accumulated in one place, so distinct values may be as many as rows.
    """
    columns = [c for c in first.columns if c in second.columns and c not in but]
    counted: dict[bool, list[DataFrame]] = {True: [], False: []}
    for column in columns:
        for here, table in enumerate((first, second)):
            value, ordered = _values(table, column, dates)
            sides = [F.count("*").alias("a"), F.lit(0).cast("long").alias("b")]
            counted[ordered].append(table.groupBy(value.alias("value")).agg(*(sides if here == 0 else [
                F.lit(0).cast("long").alias("a"), F.count("*").alias("b")])).select(F.lit(column).alias("feature"), "value", "a", "b"))

    spark = first.sparkSession
    totals, drifts = [], []
    for ordered, parts in counted.items():
        if not parts:
            continue
        counts = reduce(DataFrame.unionByName, parts).groupBy("feature", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        if ordered:
            counts = counts.repartitionByRange("feature", F.col("value").asc_nulls_first()).withColumn("part", F.spark_partition_id())
        counts = checkpointed(counts)
        sizes = counts.groupBy("feature").agg(*[F.sum(s).alias(f"all_{s}") for s in "ab"], *[
            F.sum(F.when(F.col("value").isNotNull(), F.col(s)).otherwise(0)).alias(f"held_{s}") for s in "ab"])
        totals.append(sizes)
        held = counts.where("value IS NOT NULL")
        if ordered:
            before = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
            offsets = (held.groupBy("feature", "part").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
                       .select("feature", "part", *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"before_{s}") for s in "ab"]))
            within = Window.partitionBy("feature", "part").orderBy("value")
            held = held.select("feature", "part", *[F.sum(s).over(within).alias(s) for s in "ab"]).join(
                F.broadcast(offsets), ["feature", "part"]).select("feature", *[(F.col(s) + F.col(f"before_{s}")).alias(s) for s in "ab"])
        apart = F.abs(F.try_divide("a", "held_a") - F.try_divide("b", "held_b"))
        drifts.append(held.join(F.broadcast(sizes), "feature").groupBy("feature").agg(
            (F.max(apart) if ordered else F.sum(apart) / 2).alias("drift")))
    if not totals:
        return spark.createDataFrame([], "feature string, missing_first double, missing_second double, drift double")
    missing = {n: F.try_divide(F.col(f"all_{s}") - F.col(f"held_{s}"), f"all_{s}").alias(n) for n, s in (("missing_first", "a"), ("missing_second", "b"))}
    return (reduce(DataFrame.unionByName, totals).join(reduce(DataFrame.unionByName, drifts), "feature", "left")
            .select("feature", *missing.values(), "drift"))
