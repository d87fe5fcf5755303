"""Claims are dealt over more tasks as a book grows, with the same results."""

import datetime as dt
from decimal import Decimal

from claimscope import session
from claimscope.plans import claims as claim_plans
from claimscope.plans import customers as cust
from claimscope.plans import quality, reviews
from claimscope.sources.schemas import BOOK_SCHEMAS
from claimscope.streaming import incremental

POLICIES = "policy_id long, customer_id long, start_date string, status string, annual_premium decimal(18,2)"


def test_customer_features_deal_claims_over_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2)
    claims = spark.createDataFrame([(1, 10, Decimal(5)), (1, 10, Decimal(5)), (2, 10, None), (3, 11, Decimal(7)), (4, None, Decimal(1))],
                                   "claim_id long, policy_id long, claim_amount decimal(18,2)")
    checks = spark.createDataFrame([(1, True), (1, False), (3, None)], "claim_id long, is_fraudulent boolean")
    policies = spark.createDataFrame([(10, 7, "2024-08-11", "ACTIVE", Decimal(100)), (11, 7, None, "EXPIRED", Decimal(50))], POLICIES)
    features = cust.customer_features(spark.createDataFrame([(7,), (8,)], "customer_id long"), policies, claims, checks, dt.date(2025, 8, 11))
    plan = features._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression [claim_id") == 2 and ", 3" in plan.split("RepartitionByExpression [claim_id")[1].split("\n")[0]
    found = {r.customer_id: (r.total_claims, r.total_claim_amount, r.fraud_claims, r.annual_premium_sum) for r in features.collect()}
    assert found == {7: (3, Decimal(27), 2, Decimal(100)), 8: (0, Decimal(0), 0, Decimal(0))}


def physical(frame):
    return frame._jdf.queryExecution().sparkPlan().toString()


def test_enriched_claims_are_never_sorted(spark):
    empty = {name: spark.createDataFrame([], schema) for name, schema in BOOK_SCHEMAS.items()}
    plan = physical(claim_plans.enriched_claims(empty["claims"], empty["policies"], empty["customers"]))
    assert "ShuffledHashJoin [policy_id" in plan


def test_lost_claims_are_matched_by_number_without_sorting(spark):
    empty = {name: spark.createDataFrame([], schema) for name, schema in BOOK_SCHEMAS.items()}
    assert "ShuffledHashJoin [policy_number" in physical(quality.repaired_claims(empty["claims"], empty["policies"]))


def test_anomaly_reasons_are_grouped_by_claim_without_sorting(spark, monkeypatch):
    grouped = []
    monkeypatch.setattr(reviews, "checkpointed", lambda frame: grouped.append(frame) or frame)
    scored = spark.createDataFrame([(1, "Normal"), (1, "Normal"), (2, ", ".join(reviews.REASONS[:4])), (3, reviews.REASONS[1])],
                                   "claim_id long, anomaly_reasons string")
    checks = spark.createDataFrame([(1, False), (2, True), (2, False), (3, None)], "claim_id long, is_fraudulent boolean")
    found = {r.reason: (r.claims, r.checked, r.frauds) for r in reviews.anomaly_reason_backtest(scored, checks).collect()}
    assert found == {"Normal": (1, 1, 0), reviews.REASONS[1]: (2, 1, 1), **{r: (1, 1, 1) for r in (reviews.REASONS[0], *reviews.REASONS[2:4])}}
    assert "SortAggregate" not in grouped[0]._jdf.queryExecution().executedPlan().toString()


def test_alerts_are_dealt_over_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2)
    alerts = spark.createDataFrame([(7, c, dt.date(2024, 1, 1), 3 + b, Decimal(9), b) for c in (1, 2, 3) for b in (0, 1)],
                                   "customer_id long, claim_id long, claim_date date, recent_claims long, recent_amount decimal(38,2), batch int")
    current = incremental.current_alerts(alerts)
    assert {(r.claim_id, r.recent_claims) for r in current.collect()} == {(1, 4), (2, 4), (3, 4)}
    assert "RepartitionByExpression [claim_id" in current._jdf.queryExecution().optimizedPlan().toString()


def test_reviewed_claims_meet_their_policy_in_a_join_that_can_be_split(spark):
    top = spark.createDataFrame([(7, 1), (8, 2)], "customer_id long, risk_rank int")
    policies = spark.createDataFrame([(10, 7, "AUTO", "ACTIVE"), (11, 7, None, "EXPIRED"), (12, 9, "AUTO", "ACTIVE")],
                                     "policy_id long, customer_id long, policy_type string, status string")
    claims = spark.createDataFrame([(1, 10, "2024-01-01", Decimal(5), "PENDING")] * 2 + [(2, 10, None, None, "DENIED"), (3, 12, None, None, "DENIED")],
                                   "claim_id long, policy_id long, claim_date string, claim_amount decimal(18,2), status string")
    scored = claims.selectExpr("claim_id", "5D AS risk_score", "'Normal' AS anomaly_reasons")
    checks = spark.createDataFrame([(1, True), (1, False)], "claim_id long, is_fraudulent boolean")
    review = reviews.high_risk_customer_review(top, policies, scored, claims, checks)
    assert {(r.risk_rank, r.customer_id, r.policy_id, r.claim_id, r.checks, r.frauds) for r in review.collect()} == {
        (1, 7, 10, 1, 2, 1), (1, 7, 10, 2, 0, 0), (1, 7, 11, None, 0, 0), (2, 8, None, None, 0, 0)}
    joins = review._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner, (policy_id" in joins and "Join LeftOuter, (policy_id" not in joins


def test_claims_meet_the_few_reviewed_policies_without_a_shuffle(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(reviews, "checkpointed", lambda frame: kept.append(physical(frame)) or session.checkpointed(frame))
    book = {name: spark.createDataFrame([], schema) for name, schema in BOOK_SCHEMAS.items()}
    claims = spark.createDataFrame([(1, None, None, None, None, None, "DENIED")], book["claims"].schema)
    top = spark.createDataFrame([(7, 1)], "customer_id long, risk_rank int")
    scored = claims.selectExpr("claim_id", "5D AS risk_score", "'Normal' AS anomaly_reasons")
    review = reviews.high_risk_customer_review(top, book["policies"], scored, claims, book["fraud_detection"])
    assert [(r.customer_id, r.policy_id, r.claim_id, r.checks) for r in review.collect()] == [(7, None, None, 0)]
    assert "BroadcastHashJoin [policy_id" in kept[-1]


def test_scored_claims_carry_no_texts_that_no_score_reads(spark):
    empty = {name: spark.createDataFrame([], schema) for name, schema in BOOK_SCHEMAS.items()}
    columns = claim_plans.score_claims(empty["claims"], empty["policies"]).columns
    assert {"claim_id", "customer_id", "risk_score", "anomaly_reasons"} <= set(columns)
    assert not {"policy_number", "claim_status", "policy_status"} & set(columns)
