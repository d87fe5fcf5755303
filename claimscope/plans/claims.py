"""Claim anomaly scoring.

Every claim row (redelivered copies included) is joined to its policy and
customer, then scored from four signals:

* coverage: ``min(50, 50 * amount / coverage)``, 50 when coverage is 0;
* timing: 30 points when the claim is dated less than 30 days after the
  policy start (backdated claims included);
* history: 5 points per further claim row of the same customer, at most 20;
* outlier: the amount lies strictly outside its policy type's interquartile
  fences ``[Q1 - 1.5 IQR, Q3 + 1.5 IQR]``.

Each signal that fires adds a reason and 5 more points.  The report sorts by
reason count (``Normal`` counting as one), then risk, then claim id.

Whole-book statistics (quartiles per policy type, claim rows per customer)
are computed with aggregations that combine map-side, and joined back, so a
fleet customer holding a large share of all claims never lands in one task.
The joins back are equi-joins on the group key; adaptive execution
broadcasts the small statistics tables once they have measured small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.functions.columns import clip, iso_date
from claimscope.operators.quantiles import approx_group_quantiles, exact_group_quantiles, quantile_brackets
from claimscope.session import checkpointed, saved

REASON_HISTORY = "Multiple claims history"
REASON_COVERAGE = "High claim-to-coverage ratio"
REASON_TIMING = "Early claim after policy start"
REASON_OUTLIER = "Statistical outlier in claim amount"
NORMAL = "Normal"

# what the scores are computed from
SCORED_COLUMNS = ("claim_id", "policy_id", "customer_id", "policy_type", "claim_date", "start_date", "claim_amount", "coverage_amount")
REPORT_COLUMNS = ("claim_id", "risk_score", "is_outlier", "anomaly_reasons")


def claims_with_policy(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Claim rows left-joined to their policy, numeric gaps zero-filled, dates parsed.

    A hash join holds only policies in memory: a fleet policy's claims pass by
    one after the other and are never sorted.
    """
    pol = policies.select(
        "policy_id", "customer_id", "policy_type", "coverage_amount", "annual_premium",
        F.col("start_date").alias("_start_text"), F.col("status").alias("policy_status"),
        *[c for c in ("age",) if c in policies.columns])
    zero = F.lit(0).cast("decimal(18,2)")
    return claims.join(pol.hint("shuffle_hash"), "policy_id", "left").select(
        "claim_id", "policy_id", "customer_id", "policy_number", "policy_type",
        iso_date("claim_date").alias("claim_date"),
        iso_date("_start_text").alias("start_date"),
        F.coalesce("claim_amount", zero).alias("claim_amount"),
        F.coalesce("coverage_amount", zero).alias("coverage_amount"),
        F.coalesce("annual_premium", zero).alias("annual_premium"),
        F.col("status").alias("claim_status"), *pol.columns[6:])


def enriched_claims(claims: DataFrame, policies: DataFrame, customers: DataFrame) -> DataFrame:
    """Every claim row with its policy and customer, ready for scoring.

    Left joins keep orphans (their policy and customer columns are NULL).
    Missing amounts, coverage and premium become 0; keys and policy type stay
    NULL.  Dates are parsed from exact ISO text, other text becomes NULL.
    Policies meet their customers first, so claims are shuffled once.
    """
    held = policies.join(customers.select("customer_id", "age"), "customer_id", "left")
    return claims_with_policy(claims, held).select(
        "claim_id", "policy_id", "customer_id", "policy_number", "policy_type", "claim_date",
        "start_date", "claim_amount", "coverage_amount", "annual_premium", "claim_status",
        "policy_status", "age")


QUARTILES = (0.25, 0.75)


def amount_brackets(enriched: DataFrame) -> DataFrame:
    """Where the quartiles of claim amounts lie, per policy type: a few rows to save before ``iqr_fences``."""
    return quantile_brackets(enriched, ["policy_type"], "claim_amount", QUARTILES)


def iqr_fences(enriched: DataFrame, whisker: float = 1.5, exact: bool = True,
               accuracy: int = 10_000, brackets: DataFrame | None = None) -> DataFrame:
    """Interquartile fences of claim amounts per policy type (NULL type is a group).

    ``brackets`` may hold the saved result of ``amount_brackets``.
    """
    if exact:
        q = exact_group_quantiles(enriched, ["policy_type"], "claim_amount", QUARTILES, accuracy,
                                  brackets=brackets)
    else:
        q = approx_group_quantiles(enriched, ["policy_type"], "claim_amount", QUARTILES, accuracy)
    iqr = F.col("q1") - F.col("q0")
    return q.select(
        "policy_type", F.col("n").alias("claims"),
        F.col("q0").alias("q1"), F.col("q1").alias("q3"),
        (F.col("q0") - F.lit(whisker) * iqr).alias("lower"),
        (F.col("q1") + F.lit(whisker) * iqr).alias("upper"))


def flag_outliers(enriched: DataFrame, fences: DataFrame) -> DataFrame:
    """Add ``is_outlier``: amount strictly outside its type's fences, never NULL."""
    f = fences.select(F.col("policy_type").alias("_fence_type"), "lower", "upper")
    amount = F.col("claim_amount").cast("double")
    joined = enriched.join(f, enriched["policy_type"].eqNullSafe(f["_fence_type"]), "left")
    return joined.withColumn(
        "is_outlier",
        F.coalesce((amount < F.col("lower")) | (amount > F.col("upper")), F.lit(False))
    ).drop("_fence_type", "lower", "upper")


def coverage_columns(enriched: DataFrame) -> DataFrame:
    """Add ``coverage_ratio`` (NULL over zero coverage) and ``score_coverage``."""
    amount = F.col("claim_amount").cast("double")
    coverage = F.col("coverage_amount").cast("double")
    ratio = F.when(coverage != 0, amount / coverage)
    return enriched.withColumns({
        "coverage_ratio": ratio,
        "score_coverage": F.when(coverage == 0, F.lit(50.0))
                           .otherwise(F.least(F.lit(50.0), F.lit(50.0) * ratio)),
    })


def timing_columns(enriched: DataFrame, window_days: int = 30, points: int = 30) -> DataFrame:
    """Add ``days_since_start`` and ``score_timing`` (points below the window)."""
    days = F.datediff("claim_date", "start_date")
    return enriched.withColumns({
        "days_since_start": days,
        "score_timing": F.when(days < window_days, F.lit(points)).otherwise(F.lit(0)),
    })


def customer_claim_counts(enriched: DataFrame) -> DataFrame:
    """Claim rows per customer id over the whole book (NULL id is one group)."""
    return enriched.groupBy("customer_id").agg(F.count(F.lit(1)).alias("customer_claims"))


def customer_claim_counts_by_policy(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """``customer_claims`` counted per policy first, then summed per customer id.

    Gives the same counts as ``customer_claim_counts`` over claims left-joined
    to policies (policy ids are unique; claims without a known policy form the
    NULL customer).  Only per-policy counts, combined map-side, are shuffled
    and joined, never a claim row, so a fleet policy is one row here.
    """
    per_policy = claims.groupBy("policy_id").agg(F.count(F.lit(1)).alias("_n"))
    return (per_policy.join(policies.select("policy_id", "customer_id"), "policy_id", "left")
            .groupBy("customer_id")
            .agg(F.sum("_n").alias("customer_claims")))


def history_columns(enriched: DataFrame, per_claim: int = 5, cap: int = 20,
                    counts: DataFrame | None = None) -> DataFrame:
    """Add ``customer_claims`` and ``score_history`` = clip(5 * (n - 1), 0, 20).

    ``counts`` (customer_id, customer_claims) defaults to counting ``enriched``.
    """
    if counts is None:
        counts = customer_claim_counts(enriched)
    counts = counts.withColumnRenamed("customer_id", "_cust")
    # a hash join holds only the counts in memory, never a fleet customer's claims
    joined = enriched.join(counts.hint("shuffle_hash"), enriched["customer_id"].eqNullSafe(counts["_cust"]), "left")
    return joined.drop("_cust").withColumn(
        "score_history",
        clip((F.col("customer_claims") - 1) * per_claim, 0, cap).cast("int"))


def reason_columns(scored: DataFrame, coverage_threshold: float = 40.0) -> DataFrame:
    """Add ``anomaly_reasons`` (fixed order, ', '-joined, or Normal) and ``reason_count``."""
    reasons = F.array_compact(F.array(
        F.when(F.col("score_history") > 0, F.lit(REASON_HISTORY)),
        F.when(F.col("score_coverage") > coverage_threshold, F.lit(REASON_COVERAGE)),
        F.when(F.col("score_timing") > 0, F.lit(REASON_TIMING)),
        F.when(F.col("is_outlier"), F.lit(REASON_OUTLIER))))
    return scored.withColumns({
        "reason_count": F.size(reasons),
        "anomaly_reasons": F.when(F.size(reasons) > 0, F.array_join(reasons, ", "))
                             .otherwise(F.lit(NORMAL)),
    })


def risk_column(scored: DataFrame, per_reason: int = 5) -> DataFrame:
    """Add ``risk_score`` = coverage + timing + history + 5 per reason (not capped)."""
    return scored.withColumn(
        "risk_score",
        (F.col("score_coverage") + F.col("score_timing") + F.col("score_history")
         + F.col("reason_count") * per_reason).cast("double"))


def joined_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Claims with what scores need of their policy, joined once and checkpointed for all that is computed from them."""
    return checkpointed(claims_with_policy(claims, policies).select(*SCORED_COLUMNS))


def saved_fences(joined: DataFrame, exact: bool = True) -> DataFrame:
    """Outlier fences per policy type, a table of a few rows that Spark sends to the claims instead of shuffling them."""
    brackets = saved(amount_brackets(joined)) if exact else None
    return saved(iqr_fences(joined, exact=exact, brackets=brackets))


def score_claims(claims: DataFrame, policies: DataFrame, customers: DataFrame | None = None,
                 exact_quartiles: bool = True) -> DataFrame:
    """All per-claim scores and reasons, one row per claim row.

    No score reads a customer column, and customer ids are unique, so the
    left join to customers cannot change any row: scoring works on claims
    joined to policies alone and skips that join.
    """
    joined = joined_claims(claims, policies)
    return score_joined_claims(joined, saved_fences(joined, exact_quartiles))


def score_joined_claims(joined: DataFrame, fences: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Scores of claims that already carry their policy; ``counts`` defaults to counting them."""
    scored = timing_columns(coverage_columns(flag_outliers(joined, fences)))
    return risk_column(reason_columns(history_columns(scored, counts=counts or customer_claim_counts(joined))))


def report_order(reason_count: Column | str = "reason_count"):
    """Anomaly report order: reasons (Normal as one) desc, risk desc, claim id."""
    rc = F.col(reason_count) if isinstance(reason_count, str) else reason_count
    return [F.greatest(rc, F.lit(1)).desc(), F.col("risk_score").desc(), F.col("claim_id").asc()]


def claim_anomaly_report(claims: DataFrame, policies: DataFrame, customers: DataFrame,
                         exact_quartiles: bool = True) -> DataFrame:
    """The sorted claim report: claim_id, risk_score, is_outlier, anomaly_reasons."""
    return ordered_report(score_claims(claims, policies, customers, exact_quartiles))


def ordered_report(scored: DataFrame) -> DataFrame:
    """Scored claims as report rows in report order."""
    return scored.orderBy(*report_order()).select(*REPORT_COLUMNS)


def top_anomalous_claims(scored: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` rows of the report order (a top-k, not a full sort)."""
    return ordered_report(scored).limit(k)
