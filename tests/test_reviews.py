"""The reviews without a SQL statement, checked against the reports they build on."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimscope import jobs
from claimscope.sources.tables import Book
from book_testing import book_dir


@pytest.fixture(scope="module")
def folder():
    return book_dir("sf0.001")


def test_review_lists_every_policy_and_claim_of_the_riskiest(spark, folder):
    book, top = Book(spark, folder), [r.customer_id for r in jobs.top_risk_customers(spark, folder).collect()]
    rows = jobs.high_risk_customer_review(spark, folder).collect()
    assert {(r.risk_rank, r.customer_id) for r in rows} == {(i + 1, c) for i, c in enumerate(top)}
    policies = [r.policy_id for r in book.policies.where(F.col("customer_id").isin(top)).collect()]
    claims = {(r.policy_id, r.claim_id) for r in book.claims.where(F.col("policy_id").isin(policies)).collect()}
    assert {r.policy_id for r in rows if r.policy_id} == set(policies)
    assert sorted((r.policy_id, r.claim_id) for r in rows if r.claim_id) == sorted(claims)
    scores = {r.claim_id: (r.risk_score, r.anomaly_reasons) for r in jobs.claim_anomaly_report(spark, folder).collect()}
    assert all((r.claim_risk_score, r.anomaly_reasons) == scores[r.claim_id] for r in rows if r.claim_id)


def test_segment_moves_compare_the_books_of_two_dates(spark, folder):
    moves = jobs.customer_segment_moves(spark, folder).collect()
    assert moves and all(r.segment_before != r.segment_after for r in moves)
    assert len({r.customer_id for r in moves}) == len(moves)
    day = dt.date(2024, 12, 31)
    assert jobs.customer_segment_moves(spark, folder, day, day).count() == 0
    insured = {r.customer_id for r in Book(spark, folder).policies.where("start_date <= '2023-12-31'").collect()}
    assert {r.customer_id for r in moves} <= insured
