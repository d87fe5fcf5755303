"""Streaming jobs over a book folder, runnable as ``(spark, data_dir)``.

Each job streams one table of the book, stored as a file or as a folder that
receives more files, and reads the other tables as they are.  What has been
read is remembered under ``<spark.checkpoint.dir>/claimscope/streams``, by the
table's path, so the next run reads only what has been delivered since.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimscope.plans import fraud as fr
from claimscope.plans.claims import claim_anomaly_report
from claimscope.plans.reports import claims_per_policy
from claimscope.session import checkpointed, work_path
from claimscope.sources.tables import Book
from claimscope.streaming import incremental as inc

YEAR = 2024
ALERTS = "customer_id long, claim_id long, claim_date date, recent_claims long, recent_amount decimal(38,2), batch int"


def _base(spark: SparkSession, path: str, job: str) -> str:
    return work_path(spark, "streams", job, hashlib.sha256(path.encode()).hexdigest()[:16])


def _current(spark: SparkSession, data_dir: str, table: str, job: str, result: Callable[[DataFrame], DataFrame],
             reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Take in what is new in a table and rewrite the job's result table from all batches."""
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    base = _base(spark, path, job)
    inc.append_batches(inc.table_stream(spark, path, table), f"{base}/batches", f"{base}/progress", reduce)
    rows = checkpointed(result(spark.read.parquet(f"{base}/batches")))
    rows.write.mode("overwrite").parquet(f"{base}/result")
    return rows


def fraud_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly 2024 fraud counts kept current while fraud checks stream in."""
    book = Book(spark, data_dir)
    return _current(spark, data_dir, "fraud_detection", "fraud_trend",
                    lambda checks: fr.monthly_fraud_trend(
                        fr.fraudulent_claims(checks, book.claims, book.policies), YEAR),
                    lambda arrived: fr.confirmed_in_year(arrived, YEAR))


def claim_intake_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed claims merged by claim id: the newest delivery of each."""
    return _current(spark, data_dir, "claims", "claim_intake", inc.newest_claims)


def frequent_claimants_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent claimants of 2024 kept current while claims stream in."""
    book = Book(spark, data_dir)
    return _current(spark, data_dir, "claims", "frequent_claimants",
                    lambda batches: inc.frequent_claimants(batches, book.policies, book.customers),
                    lambda arrived: claims_per_policy(arrived, YEAR))


def claim_anomaly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The claim anomaly report over all delivered claims, scored once per run."""
    book = Book(spark, data_dir)
    return _current(spark, data_dir, "claims", "claim_anomaly",
                    lambda claims: claim_anomaly_report(claims.drop("batch"), book.policies, book.customers))


def claim_size_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling twelve-month quartiles of claim amounts per policy type, kept current while claims stream in.

    Every batch leaves one small sketch per policy type and month; old claims are never read again.
    """
    policies = Book(spark, data_dir).policies
    return _current(spark, data_dir, "claims", "claim_size_trend", inc.rolling_quartiles,
                    lambda arrived: inc.amount_sketches(arrived, policies))


def claim_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims that are their customer's third or later within 30 days, raised while claims stream in."""
    path = f"{data_dir.rstrip('/')}/claims.parquet"
    base = _base(spark, path, "claim_burst_alerts")
    inc.raise_burst_alerts(inc.table_stream(spark, path, "claims"), Book(spark, data_dir).policies, base, f"{base}/progress")
    rows = checkpointed(inc.current_alerts(spark.read.schema(ALERTS).parquet(f"{base}/alerts")))
    rows.write.mode("overwrite").parquet(f"{base}/result")
    return rows
