"""Customer value, loss ratio, risk score and segments.

Semantics kept on purpose:

* "Lifetime value" sets one year of premium from ACTIVE policies against all
  claims ever made, denied and pending ones included.
* A claim checked twice counts twice in the claim total and the fraud count,
  as in a row-level join of customers, policies, claims and checks.
* Customers without active premium have a loss ratio of 0, and a customer
  without policies has value 0 (a Premium Partner when its risk allows).
* A value >= 0 with risk > 60 is on the Watch List.

``customer_master`` materialises that row-level join.  The per-customer
features never build it: fraud checks are first counted per claim, claims
summed per policy and policies per customer, which gives the same numbers
while no task ever holds a fleet customer's claims.  Claims and checks meet in
tasks of a bounded number of rows, however large the book is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.functions.columns import iso_date, safe_divide
from claimscope.session import task_count

SEGMENT_COLUMNS = ("customer_id", "lifetime_value", "loss_ratio", "risk_score", "segment")
DEFAULT_AS_OF = _dt.date(2025, 8, 11)


def customer_master(customers: DataFrame, policies: DataFrame, claims: DataFrame,
                    fraud: DataFrame) -> DataFrame:
    """Customers -> policies -> claims -> checks, keeping customers and policies without children.

    Written as inner joins plus anti-joined remainders rather than a chain of
    left joins: a left join cannot split a skewed key on its right side, and
    claims are heavily skewed towards one fleet policy.
    """
    cus = customers.select("customer_id")
    pol = policies.select("policy_id", "customer_id", "policy_type", "annual_premium",
                          iso_date("start_date").alias("start_date"),
                          F.col("status").alias("policy_status"))
    held = pol.join(cus, "customer_id")
    cl = claims.select("claim_id", "policy_id", "claim_amount",
                       iso_date("claim_date").alias("claim_date"),
                       F.col("status").alias("claim_status"))
    checks = fraud.select("detection_id", "claim_id", "is_fraudulent")

    claim_rows = cl.join(held, "policy_id").join(checks, "claim_id", "left")
    # one row per claimed policy: the right side of an anti-join can't be split
    no_claims = held.join(cl.select("policy_id").distinct(), "policy_id", "left_anti")
    no_policies = cus.join(held.select("customer_id"), "customer_id", "left_anti")
    cols = ["customer_id", "policy_id", "policy_type", "annual_premium", "start_date",
            "policy_status", "claim_id", "claim_amount", "claim_date", "claim_status",
            "detection_id", "is_fraudulent"]
    return (claim_rows.select(*cols)
            .unionByName(no_claims, allowMissingColumns=True)
            .unionByName(no_policies, allowMissingColumns=True)
            .select(*cols))


def active_premium_by_customer(policies: DataFrame) -> DataFrame:
    """Sum of premium over each customer's policies whose status is exactly ACTIVE."""
    return (policies.where((F.col("status") == "ACTIVE") & F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("active_policies"),
                 F.sum("annual_premium").cast("decimal(38,2)").alias("active_premium")))


def customer_features(customers: DataFrame, policies: DataFrame, claims: DataFrame,
                      fraud: DataFrame, as_of: _dt.date = DEFAULT_AS_OF, tasks: int | None = None) -> DataFrame:
    """Per customer: first start, claims, claim total, fraud rows, tenure, active premium.

    Claims and checks meet in ``tasks`` tasks, by default as many as the claims fill.
    """
    tasks = tasks or task_count(claims)
    checks = fraud.select("claim_id", "is_fraudulent").repartition(tasks, "claim_id").groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("_checks"), F.count_if(F.col("is_fraudulent")).alias("_frauds"))
    # a hash join holds only the checks in memory and needs no sorted claims
    rows = (claims.select("claim_id", "policy_id", "claim_amount").repartition(tasks, "claim_id")
            .join(checks.hint("shuffle_hash"), "claim_id", "left"))
    fan_out = F.greatest(F.coalesce("_checks", F.lit(0)), F.lit(1))
    # copies of a claim lie in one task already, so this needs no shuffle
    per_claim = rows.groupBy("claim_id", "policy_id").agg(
        F.sum(F.col("claim_amount") * fan_out).alias("_amount"),
        F.sum(F.coalesce("_frauds", F.lit(0))).alias("_frauds"))
    per_policy = per_claim.groupBy("policy_id").agg(
        F.count("claim_id").alias("_claims"), F.sum("_amount").alias("_amount"), F.sum("_frauds").alias("_frauds"))
    pol = policies.select("policy_id", "customer_id", iso_date("start_date").alias("_start"),
                          "status", "annual_premium")
    per_customer = (pol.join(per_policy.hint("shuffle_hash"), "policy_id", "left")
                    .groupBy("customer_id")
                    .agg(F.min("_start").alias("first_policy_start"),
                         F.sum("_claims").alias("_claims"),
                         F.sum("_amount").alias("_amount"),
                         F.sum("_frauds").alias("_frauds"),
                         F.sum(F.when(F.col("status") == "ACTIVE", F.col("annual_premium")))
                         .alias("_active")))
    zero = F.lit(0).cast("decimal(38,2)")
    days = F.datediff(F.lit(as_of), F.col("first_policy_start"))
    return (customers.select("customer_id").join(per_customer, "customer_id", "left")
            .select("customer_id", "first_policy_start",
                    F.coalesce("_claims", F.lit(0)).cast("long").alias("total_claims"),
                    F.coalesce(F.col("_amount").cast("decimal(38,2)"), zero).alias("total_claim_amount"),
                    F.coalesce("_frauds", F.lit(0)).cast("long").alias("fraud_claims"),
                    days.alias("policy_tenure_days"),
                    (days.cast("double") / F.lit(365.25)).alias("policy_tenure_years"),
                    F.coalesce(F.col("_active").cast("decimal(38,2)"), zero).alias("annual_premium_sum")))


def value_columns(features: DataFrame) -> DataFrame:
    """Add lifetime value, loss ratio and claim frequency."""
    return features.withColumns({
        "lifetime_value": (F.col("annual_premium_sum") - F.col("total_claim_amount"))
        .cast("decimal(38,2)"),
        "loss_ratio": safe_divide("total_claim_amount", "annual_premium_sum"),
        "claim_frequency_per_year": safe_divide("total_claims", "policy_tenure_years"),
    })


def risk_columns(valued: DataFrame, weights=(50.0, 30.0, 20.0)) -> DataFrame:
    """Add ``risk_score`` from min-max scaled loss ratio, fraud rows and frequency.

    The six extremes are one global aggregation (partial per task, merged on
    one row) read as a single struct-valued scalar subquery; a measure whose
    min equals its max scales to 0 for everyone.
    """
    measures = ("loss_ratio", "fraud_claims", "claim_frequency_per_year")
    # one struct-valued scalar subquery: one aggregation, read field by field
    ext = valued.agg(F.struct(
        *[F.min(F.col(m).cast("double")).alias(f"{m}_min") for m in measures],
        *[F.max(F.col(m).cast("double")).alias(f"{m}_max") for m in measures]).alias("e")).scalar()
    score = F.lit(0.0)
    for m, w in zip(measures, weights):
        lo, hi = ext.getField(f"{m}_min"), ext.getField(f"{m}_max")
        scaled = F.when(hi > lo, (F.col(m).cast("double") - lo) / (hi - lo)).otherwise(F.lit(0.0))
        score = score + F.lit(w) * scaled
    return valued.withColumn("risk_score", score)


def segment_column(scored: DataFrame, low: float = 40.0, high: float = 60.0) -> DataFrame:
    """Add ``segment`` from unrounded value and risk at the two risk cut-offs."""
    v, r = F.col("lifetime_value"), F.col("risk_score")
    return scored.withColumn(
        "segment",
        F.when((v >= 0) & (r <= low), F.lit("Premium Partner"))
        .when((v >= 0) & (r > low) & (r <= high), F.lit("Growth Prospect"))
        .when((v < 0) & (r > high), F.lit("Risk Management"))
        .otherwise(F.lit("Watch List")))


def segment_customers(customers: DataFrame, policies: DataFrame, claims: DataFrame,
                      fraud: DataFrame, as_of: _dt.date = DEFAULT_AS_OF,
                      low: float = 40.0, high: float = 60.0) -> DataFrame:
    """Every customer with value, loss ratio, risk score and segment."""
    features = customer_features(customers, policies, claims, fraud, as_of)
    return segment_valued(value_columns(features), low, high)


def segment_valued(valued: DataFrame, low: float = 40.0, high: float = 60.0) -> DataFrame:
    """Risk score and segment for customers that already carry ``value_columns``.

    The risk score's extremes are a scalar subquery over ``valued``, so the
    plan reads ``valued`` twice: pass a materialised table (a checkpoint) to
    compute the customer features once.
    """
    return segment_column(risk_columns(valued), low, high)


def customer_segmentation_report(customers: DataFrame, policies: DataFrame, claims: DataFrame,
                                 fraud: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The customer report in id order."""
    return segmentation_report(segment_customers(customers, policies, claims, fraud, as_of))


def segmentation_report(segmented: DataFrame) -> DataFrame:
    """The report columns of segmented customers, in id order."""
    return segmented.select(*SEGMENT_COLUMNS).orderBy("customer_id")


def segment_counts(segmented: DataFrame) -> DataFrame:
    """Customers per segment, largest first."""
    return (segmented.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(F.col("customers").desc(), F.col("segment").asc()))


def top_risk_customers(segmented: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` riskiest customers (ties by id)."""
    return (segmented.orderBy(F.col("risk_score").desc(), F.col("customer_id").asc())
            .limit(k).select(*SEGMENT_COLUMNS))
