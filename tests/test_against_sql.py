"""Each job with a SQL statement of its result must return exactly those rows."""

import os

import pytest

from claimscope import jobs
from claimscope.plans.sql import oracle_queries
from book_testing import assert_same_rows, book_dir, duck_for

# jobs whose row order is part of the result
ORDERED = {
    "frequent_claimants", "premium_by_demographics", "customer_age_bands", "top_detection_methods",
    "repeat_fraud_customers", "monthly_fraud_trend", "fraud_summary", "claim_anomaly_report",
    "top_anomalous_claims", "segment_counts", "top_risk_customers", "customer_segmentation_report",
    "claim_status_counts", "redelivered_claims", "null_counts", "summary_stats", "preview_rows",
    "target_correlation", "select_by_correlation", "claim_type_summary", "fraud_check_latency", "loss_ratio_by_policy_type",
    "premium_retention_by_start_year",
}
# columns a job returns beyond those its SQL states
PROJECT = {"preview_rows": ["Index", "F1", "C"]}

BOOKS = [b for b in ("sf0.001", "odd") if os.path.isdir(book_dir(b))]


@pytest.mark.parametrize("book", BOOKS)
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_sql(spark, book, name):
    folder = book_dir(book)
    df = getattr(jobs, name)(spark, folder)
    if name in PROJECT:
        df = df.select(*PROJECT[name])
    expected = duck_for(folder).sql(oracle_queries()[name]).fetchall()
    assert_same_rows(df.collect(), expected, ordered=name in ORDERED)
