"""Keep book results current while one table grows by appended files.

A stream reduces each micro-batch to the rows or counts that a report needs and
writes them to a folder of their own, ``batch=<number>``.  Spark replays an
unfinished batch with the same input and number, so a stop at any point neither
loses nor repeats a row.  The report reads all batches and joins them to the
other tables once, however many files have arrived.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscope.functions.columns import iso_date
from claimscope.plans.investigation import customer_claims
from claimscope.plans.reports import frequent_claimants_from_policies
from claimscope.session import checkpointed, task_count
from claimscope.sources.schemas import BOOK_SCHEMAS
from claimscope.sources.tables import typed_claims


def table_stream(spark: SparkSession, path: str, table: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream the files of one book table, stored as a single file or as a folder of files."""
    folder, _, name = path.rpartition("/")
    # by default, Spark would skip files that are a week older than the newest one for good
    # a plain path must be a folder; a pattern that matches only this name may be either
    return (spark.readStream.schema(BOOK_SCHEMAS[table])
            .option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", "36500d")
            .parquet(f"{folder}/{{{name}}}"))


def append_batches(stream: DataFrame, target: str, checkpoint: str,
                   reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Process everything that has arrived since the last run and write each reduced batch."""
    def write(batch: DataFrame, number: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{target}/batch={number}")

    for_each_batch(stream, checkpoint, write)


def for_each_batch(stream: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None]) -> None:
    """Hand everything that has arrived since the last run to ``write``, which may see a batch again after a stop."""
    (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def frequent_claimants(batches: DataFrame, policies: DataFrame, customers: DataFrame) -> DataFrame:
    """Frequent claimants from batches of claim counts and amounts per policy."""
    per_policy = batches.groupBy("policy_id").agg(F.sum("claims").alias("claims"), F.sum("amount").alias("amount"))
    return frequent_claimants_from_policies(per_policy, policies, customers)


def newest_claims(batches: DataFrame) -> DataFrame:
    """One typed row per claim id, from the latest batch that delivered it."""
    rows = typed_claims(batches)
    columns = [c for c in rows.columns if c not in ("claim_id", "batch")]
    return (rows.groupBy("claim_id").agg(F.max(F.struct("batch", *columns)).alias("newest"))
            .select("claim_id", *[f"newest.{c}" for c in columns]))


def amount_sketches(claims: DataFrame, policies: DataFrame, size: int = 1000) -> DataFrame:
    """A quantile sketch of the claim amounts per policy type and month of the claim date."""
    month = F.trunc(iso_date("claim_date"), "month")
    return (claims.where("claim_amount IS NOT NULL").select("policy_id", month.alias("month"), F.col("claim_amount").cast("double").alias("amount"))
            .where("month IS NOT NULL").join(policies.select("policy_id", "policy_type"), "policy_id").groupBy("policy_type", "month")
            .agg(F.count("*").alias("claims"), F.kll_sketch_agg_double("amount", size).alias("sketch")))


def rolling_quartiles(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Quartiles per policy type over the ``months`` up to each month with claims, from sketches alone."""
    # one row per type and month, then each joins the windows of the months after it
    monthly = checkpointed(sketches.groupBy("policy_type", "month").agg(
        F.sum("claims").alias("claims"), F.kll_merge_agg_double("sketch").alias("sketch")))
    ahead = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months("month", i)))
    windows = (monthly.select("policy_type", ahead.alias("month"), "claims", "sketch").groupBy("policy_type", "month")
               .agg(F.sum("claims").alias("claims"), F.kll_merge_agg_double("sketch").alias("sketch")))
    own = monthly.select(F.col("policy_type").alias("_type"), F.col("month").alias("_month"))
    quartile = {name: F.kll_sketch_get_quantile_double("sketch", F.lit(p)) for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))}
    return (windows.join(own, F.col("policy_type").eqNullSafe(F.col("_type")) & (F.col("month") == F.col("_month")), "left_semi")
            .select("policy_type", F.date_format("month", "yyyy-MM").alias("month_year"), "claims", *[q.alias(n) for n, q in quartile.items()]))


PERIOD_DAYS = 30


def burst_alerts(claims: DataFrame, days: int = PERIOD_DAYS, least: int = 3) -> DataFrame:
    """Claims that are their customer's third or later within ``days``, with the number and amount of those claims.

    Counted over a customer's distinct claim days, so a fleet customer's claims
    never meet in one window.
    """
    daily = (claims.groupBy("customer_id", "claim_date").agg(F.count("*").alias("n"), F.sum("claim_amount").alias("amount"))
             .repartition(task_count(claims), "customer_id"))
    recent = Window.partitionBy("customer_id").orderBy(F.datediff("claim_date", F.lit("1970-01-01"))).rangeBetween(1 - days, 0)
    counted = daily.select("customer_id", "claim_date", F.sum("n").over(recent).alias("recent_claims"),
                           F.sum("amount").over(recent).cast("decimal(38,2)").alias("recent_amount")).where(F.col("recent_claims") >= least)
    return claims.join(counted.hint("shuffle_hash"), ["customer_id", "claim_date"]).select(
        "customer_id", "claim_id", "claim_date", "recent_claims", "recent_amount")


def raise_burst_alerts(stream: DataFrame, policies: DataFrame, base: str, checkpoint: str) -> None:
    """Store arriving claims by the period of their date and raise the alerts that they change.

    A claim changes alerts of its own and the next period only.  Of the claims
    stored by earlier batches, a batch reads those periods and the one before, and
    of these the customers that have new claims.
    """
    spark = stream.sparkSession

    def write(batch: DataFrame, number: int) -> None:
        period = F.floor(F.datediff("claim_date", F.lit("1970-01-01")) / PERIOD_DAYS).cast("int")
        arrived = checkpointed(customer_claims(batch, policies).select("claim_id", "customer_id", "claim_date", "claim_amount", period.alias("period")))
        tasks = task_count(arrived)
        files = 8 + tasks // 50  # of each period at most, so that the busiest ones don't fill a task
        (arrived.repartition(tasks, "period", F.pmod(F.xxhash64("claim_id"), F.lit(files)))
         .write.mode("overwrite").partitionBy("period").parquet(f"{base}/claims/batch={number}"))
        # at most one row per month of the calendar
        touched = sorted({p + k for (p,) in arrived.select("period").distinct().collect() for k in (0, 1)})
        near = arrived
        if touched and number:  # nothing is stored before the first batch, whose claims are distinct already
            stored = spark.read.parquet(f"{base}/claims")
            earlier = (stored.where((F.col("batch") < number) & F.col("period").isin(sorted({p - k for p in touched for k in (0, 1)})))
                       .join(arrived.select("customer_id").distinct().hint("shuffle_hash"), "customer_id", "left_semi"))
            near = arrived.unionByName(earlier.select(*arrived.columns))
            near = checkpointed(near.repartition(task_count(stored), "claim_id").dropDuplicates(["claim_id"]))
        changed = burst_alerts(near).where(
            F.floor(F.datediff("claim_date", F.lit("1970-01-01")) / PERIOD_DAYS).isin(touched))
        changed.write.mode("overwrite").parquet(f"{base}/alerts/batch={number}")

    for_each_batch(stream, checkpoint, write)


def current_alerts(batches: DataFrame) -> DataFrame:
    """The newest state of each alert."""
    columns = [c for c in batches.columns if c not in ("claim_id", "batch")]
    return (batches.repartition(task_count(batches), "claim_id").groupBy("claim_id").agg(F.max_by(F.struct(*columns), "batch").alias("newest"))
            .select("newest.customer_id", "claim_id", *[f"newest.{c}" for c in columns if c != "customer_id"]))
