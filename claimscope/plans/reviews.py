"""Reviews that set fraud verdicts, scores and time against each other."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions.columns import blank_to, iso_date
from claimscope.plans import claims as claim_plans
from claimscope.plans.fraud import DEFAULT_METHOD
from claimscope.session import checkpointed, saved, task_count

REASONS = (claim_plans.REASON_HISTORY, claim_plans.REASON_COVERAGE, claim_plans.REASON_TIMING,
           claim_plans.REASON_OUTLIER, claim_plans.NORMAL)
# every text that ``anomaly_reasons`` can hold
COMBINATIONS = sorted([claim_plans.NORMAL, *(", ".join(c) for n in range(1, 5) for c in combinations(REASONS[:4], n))])


def city_key(city: str) -> Column:
    """A city without regard to case and edge spaces; NULL for a blank one."""
    return F.nullif(F.upper(F.trim(city)), F.lit(""))


def fraud_rate_by_city(customers: DataFrame, policies: DataFrame, claims: DataFrame, fraud: DataFrame) -> DataFrame:
    """Claim rows, confirmed fraud rows and their ratio per customer city.

    Case and edge spaces of a city don't matter; missing and blank ones form one
    row.  Each confirmed check counts once per delivery of its claim.  Claims
    are counted per policy before they meet it.
    """
    confirmed = fraud.where("is_fraudulent").groupBy("claim_id").agg(F.count("*").alias("frauds"))
    per_policy = (claims.groupBy("policy_id", "claim_id").agg(F.count("*").alias("copies"))
                  .join(confirmed, "claim_id", "left").groupBy("policy_id")
                  .agg(F.sum("copies").alias("claim_rows"),
                       F.sum(F.col("copies") * F.coalesce("frauds", F.lit(0))).alias("fraud_rows")))
    return (per_policy.join(policies.select("policy_id", "customer_id"), "policy_id")
            .join(customers.select("customer_id", city_key("city").alias("city")), "customer_id").groupBy("city")
            .agg(F.sum("claim_rows").alias("claim_rows"), F.sum("fraud_rows").alias("fraud_rows"))
            .withColumn("fraud_rate", F.col("fraud_rows") / F.col("claim_rows")))


def detection_confidence_calibration(fraud: DataFrame) -> DataFrame:
    """Checks and the share confirmed as fraud, per detection method and tenth of the confidence score.

    A score of 1 belongs to the last tenth; missing and impossible scores have none.
    """
    score = F.col("confidence_score")
    tenth = sum((F.when(score >= t / 10, 1).otherwise(0) for t in range(1, 10)), F.lit(0))
    return (fraud.select(blank_to("detected_by", DEFAULT_METHOD).alias("detected_by"), "is_fraudulent",
                         F.when(score.between(0, 1), tenth).cast("int").alias("score_tenth"))
            .groupBy("detected_by", "score_tenth")
            .agg(F.count("*").alias("checks"), F.count_if("is_fraudulent").alias("frauds"))
            .withColumn("fraud_share", F.col("frauds") / F.col("checks")))


def anomaly_reason_backtest(scored: DataFrame, fraud: DataFrame, tasks: int | None = None) -> DataFrame:
    """How many claims with each anomaly reason were checked and found to be fraud.

    Copies of a claim are one claim.  ``fraud_share`` is the part of the checked
    claims that are fraud, ``fraud_found`` the part of all frauds that have the
    reason; both are NULL where there is nothing to divide by.  Claims and checks
    meet in ``tasks`` tasks, by default as many as the claims fill.
    """
    tasks = tasks or task_count(scored)
    verdicts = (fraud.where("is_fraudulent IS NOT NULL").select("claim_id", "is_fraudulent").repartition(tasks, "claim_id")
                .groupBy("claim_id").agg(F.max("is_fraudulent").alias("is_fraud")))
    # claims are grouped with the number of their combination in text order: numbers need no sorting, unlike texts
    texts = F.array(*[F.lit(c) for c in COMBINATIONS])
    combined = (scored.select("claim_id", F.array_position(texts, F.col("anomaly_reasons")).alias("combination"))
                .repartition(tasks, "claim_id").groupBy("claim_id").agg(F.max("combination").alias("combination"))
                .join(verdicts.hint("shuffle_hash"), "claim_id", "left").groupBy("combination")
                .agg(F.count("*").alias("claims"), F.count("is_fraud").alias("checked"),
                     F.count_if("is_fraud").alias("frauds")))
    combined = checkpointed(combined.withColumn("reasons", F.element_at(texts, F.col("combination").cast("int"))))
    counts = (combined.withColumn("reason", F.explode(F.split("reasons", ", "))).groupBy("reason")
              .agg(*[F.sum(c).alias(c) for c in ("claims", "checked", "frauds")]))
    every = combined.select(F.sum("frauds"))
    reasons = scored.sparkSession.createDataFrame([(r,) for r in REASONS], "reason string")
    return (reasons.join(counts, "reason", "left")
            .select("reason", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("claims", "checked", "frauds")])
            .withColumn("fraud_share", F.try_divide("frauds", "checked"))
            .withColumn("fraud_found", F.try_divide(F.col("frauds"), every.scalar())))


def high_risk_customer_review(top: DataFrame, policies: DataFrame, scored: DataFrame, claims: DataFrame,
                              fraud: DataFrame) -> DataFrame:
    """Every policy and distinct claim of a few customers, with scores and fraud checks.

    ``top`` holds those customers' ids and ``risk_rank``.  A policy without
    claims and a customer without policies keep one row.
    """
    # the few customers' policies first, then the claims of these policies, then the checks of these claims
    held = checkpointed(policies.join(F.broadcast(top), "customer_id").select(
        "risk_rank", "customer_id", "policy_id", "policy_type", F.col("status").alias("policy_status")))
    # saved, so that Spark knows its size: while it is small, claims needn't be shuffled to meet it
    insured = saved(top.join(held.drop("risk_rank"), "customer_id", "left"))
    history = checkpointed(claims.select("claim_id", "policy_id", iso_date("claim_date").alias("claim_date"), "claim_amount",
                                         F.col("status").alias("claim_status"))
                           .join(insured.select("policy_id"), "policy_id", "left_semi").dropDuplicates(["claim_id", "policy_id"]))
    theirs = history.select("claim_id").distinct()
    scores = scored.join(theirs, "claim_id", "left_semi").groupBy("claim_id").agg(
        F.max("risk_score").alias("claim_risk_score"), F.max("anomaly_reasons").alias("anomaly_reasons"))
    checks = fraud.join(theirs, "claim_id", "left_semi").groupBy("claim_id").agg(
        F.count("*").alias("checks"), F.count_if("is_fraudulent").alias("frauds"))
    # an inner join and the policies it drops: a left join would sort a fleet policy's claims in one task
    unclaimed = insured.join(history.select("policy_id").distinct(), "policy_id", "left_anti")
    return (history.join(insured, "policy_id").unionByName(unclaimed, allowMissingColumns=True)
            .join(scores, "claim_id", "left").join(checks, "claim_id", "left")
            .select("risk_rank", "customer_id", "policy_id", "policy_type", "policy_status", "claim_id", "claim_date",
                    "claim_amount", "claim_status", "claim_risk_score", "anomaly_reasons",
                    F.coalesce("checks", F.lit(0)).alias("checks"), F.coalesce("frauds", F.lit(0)).alias("frauds")))


def book_as_of(policies: DataFrame, claims: DataFrame, fraud: DataFrame,
               date: dt.date) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Policies, claims and fraud checks dated on or before ``date``."""
    return (policies.where(iso_date("start_date") <= F.lit(date)), claims.where(iso_date("claim_date") <= F.lit(date)),
            fraud.where(iso_date("detection_date") <= F.lit(date)))


def segment_moves(before: DataFrame, after: DataFrame, insured: DataFrame) -> DataFrame:
    """Customers in ``insured`` whose segment differs between two segmented books."""
    def named(frame: DataFrame, when: str) -> DataFrame:
        return frame.select("customer_id", F.col("segment").alias(f"segment_{when}"),
                            F.col("lifetime_value").cast("decimal(38,2)").alias(f"value_{when}"),
                            F.col("risk_score").alias(f"risk_{when}"))

    return (named(before, "before").join(named(after, "after"), "customer_id")
            .where("segment_before != segment_after").join(insured.select("customer_id"), "customer_id", "left_semi")
            .select("customer_id", "segment_before", "segment_after", "value_before", "value_after",
                    "risk_before", "risk_after"))


def claims_by_start_year(policies: DataFrame, claims: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    """Policies started up to ``year``, and their claims up to then summed per policy and lag in years."""
    started = policies.select("policy_id", F.year(iso_date("start_date")).alias("start_year")).where(F.col("start_year") <= year)
    dated = (claims.dropDuplicates(["claim_id"]).select(
        "policy_id", F.year(iso_date("claim_date")).alias("claim_year"), "claim_amount").where(F.col("claim_year") <= year)
        .groupBy("policy_id", "claim_year").agg(F.sum("claim_amount").alias("amount")))
    lag = F.greatest(F.col("claim_year") - F.col("start_year"), F.lit(0))
    return started, started.join(dated, "policy_id").select("policy_id", "start_year", lag.alias("lag"), "amount")


def claims_reserve_estimate(policies: DataFrame, claims: DataFrame, year: int = 2024) -> DataFrame:
    """Claims still to come per start year of the policies, by the chain-ladder method.

    A start year's claims are summed by their lag in years.  How the total of
    older start years grew from one lag to the next is applied to younger ones.
    """
    started, by_policy = claims_by_start_year(policies, claims, year)
    paid = by_policy.groupBy("start_year", "lag").agg(F.sum("amount").alias("amount"))
    cohorts = started.groupBy("start_year").agg(F.count("*").alias("policies"))
    # from here on there is one row per start year and lag
    known = cohorts.withColumn("lag", F.explode(F.sequence(F.lit(0), year - F.col("start_year"))))
    by_lag = Window.partitionBy("start_year").orderBy("lag")
    total = F.sum(F.coalesce("amount", F.lit(0))).over(by_lag)
    grown = (known.join(paid, ["start_year", "lag"], "left").withColumn("total", total)
             .withColumn("next", F.lead("total").over(by_lag)))
    factors = (grown.where("next IS NOT NULL").groupBy("lag")
               .agg(F.coalesce(F.try_divide(F.sum("next").cast("double"), F.sum("total").cast("double")), F.lit(1.0)).alias("factor")))
    latest = grown.where(F.col("lag") == year - F.col("start_year"))
    # the factors of all lags a start year has still to go through
    ahead = (latest.select("start_year", F.explode(F.sequence("lag", F.greatest("lag", F.lit(year) - cohorts.agg(
        F.min("start_year")).scalar()))).alias("lag")).join(factors, "lag").groupBy("start_year")
        .agg(F.product("factor").alias("growth")))
    ultimate = F.col("total").cast("double") * F.coalesce("growth", F.lit(1.0))
    return (latest.join(ahead, "start_year", "left")
            .select("start_year", "policies", F.col("total").cast("decimal(38,2)").alias("claims_to_date"),
                    ultimate.alias("ultimate_claims"), (ultimate - F.col("total").cast("double")).alias("reserve")))
