"""Fraud reports: confirmed fraud rows, detection methods, trends and checks.

A fraud row is one confirmed check matched to its claim and the claim's
policy; every matching combination counts, so a redelivered claim or a second
check of a claim gives two rows.  Blank detection methods are reported as
``AUTOMATED_SYSTEM``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.functions.columns import blank_to, iso_date, rounded_ratio
from claimscope.operators.quantiles import exact_group_quantiles

DEFAULT_METHOD = "AUTOMATED_SYSTEM"


def fraudulent_claims(fraud: DataFrame, claims: DataFrame, policies: DataFrame) -> DataFrame:
    """One row per confirmed check x matching claim row x policy."""
    checks = fraud.where(F.col("is_fraudulent")).select(
        "detection_id", "claim_id", "detected_by", "detection_date")
    cl = claims.select("claim_id", "policy_id", "claim_amount")
    pol = policies.select("policy_id", "policy_type", "customer_id")
    return (checks.join(cl, "claim_id").join(pol, "policy_id")
            .select("detection_id", "policy_type", "customer_id", "claim_amount",
                    iso_date("detection_date").alias("detection_date"),
                    blank_to("detected_by", DEFAULT_METHOD).alias("detected_by")))


def confirmed_in_year(fraud: DataFrame, year: int) -> DataFrame:
    """Confirmed fraud checks whose detection date text lies within ``year``."""
    return fraud.where(F.col("is_fraudulent")
                       & F.col("detection_date").between(f"{year:04d}-01-01", f"{year:04d}-12-31"))


def detection_method_stats(fraud_rows: DataFrame) -> DataFrame:
    """Per method: fraud rows, rounded mean amount, rounded share of all fraud rows.

    The overall total is a scalar subquery, computed once and inlined.
    """
    per_method = fraud_rows.groupBy("detected_by").agg(
        F.count(F.lit(1)).alias("total_frauds_detected"),
        F.sum("claim_amount").alias("_amount_sum"),
        F.count("claim_amount").alias("_amount_n"))
    total = fraud_rows.select(F.count(F.lit(1))).scalar()
    return per_method.select(
        "detected_by", "total_frauds_detected",
        rounded_ratio("_amount_sum", "_amount_n").alias("avg_fraud_amount"),
        rounded_ratio(F.col("total_frauds_detected") * 100, total).alias("fraud_catch_rate"))


def top_detection_methods(stats: DataFrame) -> DataFrame:
    """Methods whose rounded share equals the highest, ties all kept."""
    best = stats.select(F.max("fraud_catch_rate")).scalar()
    return (stats.where(F.col("fraud_catch_rate") == best)
            .orderBy(F.col("total_frauds_detected").desc(), F.col("fraud_catch_rate").desc(),
                     F.col("detected_by").asc())
            .select("detected_by", "total_frauds_detected", "fraud_catch_rate", "avg_fraud_amount"))


def policy_type_fraud_counts(fraud_rows: DataFrame) -> DataFrame:
    return fraud_rows.groupBy("policy_type").agg(F.count(F.lit(1)).alias("fraud_rows"))


def most_fraud_prone_policy_type(fraud_rows: DataFrame) -> DataFrame:
    """The policy type with most fraud rows; ties to the smallest text, NULL last."""
    return (policy_type_fraud_counts(fraud_rows)
            .orderBy(F.col("fraud_rows").desc(), F.col("policy_type").asc_nulls_last())
            .limit(1))


def repeat_fraud_customers(fraud_rows: DataFrame, min_rows: int = 2) -> DataFrame:
    """Customers behind at least ``min_rows`` fraud rows, by id."""
    return (fraud_rows.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("fraud_rows"))
            .where(F.col("fraud_rows") >= min_rows)
            .orderBy("customer_id"))


def month_spine(spark, year: int) -> DataFrame:
    """The twelve ``yyyy-MM`` labels of a year."""
    return spark.range(1).select(F.explode(F.sequence(
        F.make_date(F.lit(year), F.lit(1), F.lit(1)),
        F.make_date(F.lit(year), F.lit(12), F.lit(1)),
        F.expr("INTERVAL 1 MONTH"))).alias("_m")).select(
        F.date_format("_m", "yyyy-MM").alias("month_year"))


def monthly_fraud_trend(fraud_rows: DataFrame, year: int = 2024) -> DataFrame:
    """Fraud rows per detection month of ``year``; all twelve months, 0 when none."""
    d = F.col("detection_date")
    counts = (fraud_rows
              .where((d >= F.make_date(F.lit(year), F.lit(1), F.lit(1)))
                     & (d <= F.make_date(F.lit(year), F.lit(12), F.lit(31))))
              .groupBy(F.date_format(d, "yyyy-MM").alias("month_year"))
              .agg(F.count(F.lit(1)).alias("frauds")))
    spine = month_spine(fraud_rows.sparkSession, year)
    # both sides hold at most twelve rows
    return (spine.join(F.broadcast(counts), "month_year", "left")
            .select("month_year", F.coalesce("frauds", F.lit(0)).cast("long").alias("frauds"))
            .orderBy("month_year"))


def fraud_summary(fraud: DataFrame, claims: DataFrame, policies: DataFrame,
                  year: int = 2024) -> DataFrame:
    """Top detection methods, each row repeating three whole-book summaries.

    The summaries are the most fraud-prone policy type, the comma-joined ids of
    customers with two or more fraud rows (NULL if none) and the ``yyyy-MM:n``
    trend of ``year`` joined by ';'.
    """
    return fraud_summary_from_rows(fraudulent_claims(fraud, claims, policies), year)


def fraud_summary_from_rows(rows: DataFrame, year: int = 2024) -> DataFrame:
    """``fraud_summary`` over fraud rows as ``fraudulent_claims`` returns them.

    The method statistics and the three summaries are separate aggregations
    of ``rows``, the summaries scalar subqueries computed once and inlined
    into every row.  Each reads different columns, so their scans and
    shuffles cannot be shared: pass a materialised table (a checkpoint) when
    ``rows`` comes from a join over a large book.
    """
    stats = detection_method_stats(rows)
    top = top_detection_methods(stats)
    prone = most_fraud_prone_policy_type(rows).select("policy_type").scalar()
    repeaters = repeat_fraud_customers(rows).selectExpr(
        "listagg(CAST(customer_id AS STRING), ',') WITHIN GROUP (ORDER BY customer_id)").scalar()
    trend = monthly_fraud_trend(rows, year).selectExpr(
        "listagg(concat(month_year, ':', CAST(frauds AS STRING)), ';') "
        "WITHIN GROUP (ORDER BY month_year)").scalar()
    return (top.select(
        F.col("detected_by").alias("detection_method"),
        "total_frauds_detected", "fraud_catch_rate", "avg_fraud_amount",
        prone.alias("most_fraud_prone_policy_type"),
        repeaters.alias("high_risk_customers"),
        trend.alias(f"monthly_fraud_trend_{year}"))
        .orderBy(F.col("total_frauds_detected").desc(), F.col("fraud_catch_rate").desc(),
                 F.col("detection_method").asc()))


def fraud_checks_per_claim(fraud: DataFrame, min_checks: int = 2) -> DataFrame:
    """Claims checked ``min_checks`` times or more, with verdict counts."""
    return (fraud.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("is_fraudulent")).alias("fraud_verdicts"),
        F.min(iso_date("detection_date")).alias("first_detection"))
        .where(F.col("checks") >= min_checks))


def orphan_fraud_checks(fraud: DataFrame, claims: DataFrame) -> DataFrame:
    """Checks whose claim id names no claim."""
    return (fraud.select("detection_id", "claim_id", "is_fraudulent")
            .join(claims.select("claim_id"), "claim_id", "left_anti")
            .select("detection_id", "claim_id", "is_fraudulent"))


def approx_fraud_amount_quartiles(fraud_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of fraud amounts per method (values from the data)."""
    return (fraud_rows.where(F.col("claim_amount").isNotNull())
            .groupBy("detected_by")
            .agg(F.percentile_approx(F.col("claim_amount").cast("double"),
                                     [0.25, 0.5, 0.75], accuracy).alias("_q"))
            .select("detected_by", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


def fraud_check_latency(fraud: DataFrame, claims: DataFrame, policies: DataFrame) -> DataFrame:
    """How long confirmed fraud takes to be found, per detection method.

    Over the fraud rows (confirmed check x claim row x policy): rows, rows
    with both dates valid, the exact median of days from claim date to
    detection date (linear interpolation), and the share of dated rows
    detected before their claim date, rounded half-up to 2 decimals.
    """
    checks = fraud.where(F.col("is_fraudulent")).select(
        "claim_id", blank_to("detected_by", DEFAULT_METHOD).alias("detected_by"),
        iso_date("detection_date").alias("_detected"))
    cl = claims.select("claim_id", "policy_id", iso_date("claim_date").alias("_claimed"))
    rows = (checks.join(cl, "claim_id").join(policies.select("policy_id"), "policy_id")
            .withColumn("days", F.datediff("_detected", "_claimed")))
    counts = rows.groupBy("detected_by").agg(
        F.count(F.lit(1)).alias("fraud_rows"),
        F.count("days").alias("dated_rows"),
        F.count_if(F.col("days") < 0).alias("_early"))
    medians = exact_group_quantiles(rows, ["detected_by"], "days", [0.5]).select(
        F.col("detected_by").alias("_m_method"), F.col("q0").alias("median_days"))
    return (counts.join(medians, counts["detected_by"] == medians["_m_method"], "left")
            .select("detected_by", "fraud_rows", "dated_rows", "median_days",
                    rounded_ratio(F.col("_early") * 100, "dated_rows").alias("backdated_share"))
            .orderBy(F.col("fraud_rows").desc(), F.col("detected_by").asc()))
