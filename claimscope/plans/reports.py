"""Book-level SQL-style reports: frequent claimants and premium demographics.

Both pre-aggregate the large side before joining: claims are summed per
policy before they meet policies and customers, and premiums per
(customer, policy type) before they meet customers.  A fleet policy that
holds a large share of all claims therefore shrinks to one row before any
shuffle on customer keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions.columns import age_band, age_band_order, iso_date, rounded_ratio, safe_divide


def claims_in_year(claims: DataFrame, year: int) -> DataFrame:
    """Claim rows whose date is valid ISO text within ``year``.

    The text range test is pushed to the Parquet scan; the parse keeps only
    real calendar days.
    """
    text = F.col("claim_date")
    return claims.where(text.between(f"{year:04d}-01-01", f"{year:04d}-12-31")
                        & iso_date(text).isNotNull())


def claims_per_policy(claims: DataFrame, year: int) -> DataFrame:
    """Number and amount of the claim rows dated in ``year``, per policy id."""
    return (claims_in_year(claims, year).groupBy("policy_id")
            .agg(F.count(F.lit(1)).alias("claims"), F.sum("claim_amount").alias("amount")))


def frequent_claimants(claims: DataFrame, policies: DataFrame, customers: DataFrame,
                       year: int = 2024, min_claims_exclusive: int = 2) -> DataFrame:
    """Customers with more than ``min_claims_exclusive`` claim rows dated in ``year``.

    Sorted by the rounded claim total (descending, NULL last), then id.
    """
    return frequent_claimants_from_policies(claims_per_policy(claims, year), policies, customers,
                                            min_claims_exclusive)


def frequent_claimants_from_policies(per_policy: DataFrame, policies: DataFrame, customers: DataFrame,
                                     min_claims_exclusive: int = 2) -> DataFrame:
    """Frequent claimants from the rows of ``claims_per_policy``, which may come in several parts."""
    per_customer = (per_policy.join(policies.select("policy_id", "customer_id"), "policy_id")
                    .groupBy("customer_id")
                    .agg(F.sum("claims").alias("total_claims"), F.sum("amount").alias("_amount"))
                    .where(F.col("total_claims") > min_claims_exclusive))
    return (per_customer.join(customers.select("customer_id", F.col("name").alias("customer_name")),
                              "customer_id")
            .select("customer_id", "customer_name", F.col("total_claims").cast("long"),
                    F.round("_amount", 2).cast("decimal(38,2)").alias("total_claim_amount"))
            .orderBy(F.col("total_claim_amount").desc_nulls_last(), F.col("customer_id").asc()))


def _premium_by_customer_type(policies: DataFrame) -> DataFrame:
    return (policies.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id", "policy_type")
            .agg(F.sum("annual_premium").alias("_sum"), F.count("annual_premium").alias("_n")))


def premium_by_demographics(policies: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean premium (rounded half-up) and distinct customers per age band and type.

    Policies of any status count.  Sorted by band order, then type with NULL first.
    """
    pre = _premium_by_customer_type(policies)
    bands = customers.select("customer_id", age_band("age").alias("age_group"))
    joined = pre.join(bands, "customer_id")
    grouped = joined.groupBy("age_group", "policy_type").agg(
        F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"),
        F.count(F.lit(1)).alias("customer_count"))
    return (grouped.select("age_group", "policy_type",
                           rounded_ratio("_sum", "_n").alias("avg_premium"),
                           F.col("customer_count").cast("long"))
            .orderBy(age_band_order("age_group"), F.col("policy_type").asc_nulls_first()))


def approx_premium_by_demographics(policies: DataFrame, customers: DataFrame,
                                   rsd: float = 0.01) -> DataFrame:
    """As ``premium_by_demographics`` with a HyperLogLog distinct customer count.

    Skips the per-customer pre-aggregation: one pass, one shuffle keyed by band
    and type after the join, with sketches merged map-side.
    """
    bands = customers.select("customer_id", age_band("age").alias("age_group"))
    joined = policies.select("customer_id", "policy_type", "annual_premium").join(bands, "customer_id")
    grouped = joined.groupBy("age_group", "policy_type").agg(
        F.sum("annual_premium").alias("_sum"), F.count("annual_premium").alias("_n"),
        F.approx_count_distinct("customer_id", rsd).alias("customer_count"))
    return (grouped.select("age_group", "policy_type",
                           rounded_ratio("_sum", "_n").alias("avg_premium"),
                           F.greatest(F.col("customer_count"), F.lit(1)).cast("long")
                           .alias("customer_count"))
            .orderBy(age_band_order("age_group"), F.col("policy_type").asc_nulls_first()))


def customer_age_bands(customers: DataFrame) -> DataFrame:
    """Customers per age band, in band order; impossible and missing ages are Other."""
    return (customers.groupBy(age_band("age").alias("age_group"))
            .agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(age_band_order("age_group")))


def claim_type_summary(claims: DataFrame) -> DataFrame:
    """Claim rows, total and mean amount, and denied and approved shares per claim type.

    Every row counts, redelivered copies included; the NULL type is its own
    group.  Means and shares are rounded half-up to cents / hundredths of a
    percent.  Sorted by total amount (descending, NULL last), then type.
    """
    grouped = claims.groupBy("claim_type").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("claim_amount").cast("decimal(38,2)").alias("total_amount"),
        F.count("claim_amount").alias("_n"),
        F.count_if(F.col("status") == "DENIED").alias("_denied"),
        F.count_if(F.col("status") == "APPROVED").alias("_approved"))
    return (grouped.select(
        "claim_type", "claims", "total_amount",
        rounded_ratio("total_amount", "_n").alias("avg_amount"),
        rounded_ratio(F.col("_denied") * 100, "claims").alias("denied_share"),
        rounded_ratio(F.col("_approved") * 100, "claims").alias("approved_share"))
        .orderBy(F.col("total_amount").desc_nulls_last(), F.col("claim_type").asc_nulls_last()))


def loss_ratio_by_policy_type(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Active premium against claim totals per policy type and start year.

    Claims are summed per policy first (every row, copies included), so the
    join to policies is one row per policy.  Policies with no valid start date
    form the NULL year.  ``loss_ratio`` is claim total over active premium as
    double, 0 when there is no active premium.  Sorted by type (NULL last),
    then year (NULL last).
    """
    per_policy = (claims.where(F.col("policy_id").isNotNull()).groupBy("policy_id")
                  .agg(F.count(F.lit(1)).alias("_claims"), F.sum("claim_amount").alias("_amount")))
    pol = policies.select("policy_id", "policy_type", "status", "annual_premium",
                          F.year(iso_date("start_date")).alias("start_year"))
    grouped = (pol.join(per_policy, "policy_id", "left")
               .groupBy("policy_type", "start_year")
               .agg(F.count(F.lit(1)).alias("policies"),
                    F.coalesce(F.sum("_claims"), F.lit(0)).cast("long").alias("claims"),
                    F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(38,2)").alias("claim_total"),
                    F.coalesce(F.sum(F.when(F.col("status") == "ACTIVE", F.col("annual_premium"))),
                               F.lit(0)).cast("decimal(38,2)").alias("active_premium")))
    return (grouped.withColumn("loss_ratio", safe_divide("claim_total", "active_premium"))
            .orderBy(F.col("policy_type").asc_nulls_last(), F.col("start_year").asc_nulls_last()))


def premium_retention_by_start_year(policies: DataFrame) -> DataFrame:
    """Policies and premium per start year and status, with the status's share of the year.

    Follows how each cohort of the book ages: of the policies started in a
    year, how many are still ACTIVE and how many EXPIRED or were CANCELLED.
    Status text is kept as stored (NULL is its own status); policies with no
    valid start date form the NULL year.  ``policy_share`` is the percentage
    of the year's policies, rounded half-up to hundredths.  The year totals
    come from a window over the small (year, status) table, never over policy
    rows.  Sorted by year (NULL last), then status (NULL last).
    """
    grouped = (policies.groupBy(F.year(iso_date("start_date")).alias("start_year"), "status")
               .agg(F.count(F.lit(1)).alias("policies"),
                    F.coalesce(F.sum("annual_premium"), F.lit(0)).cast("decimal(38,2)")
                    .alias("total_premium")))
    year_total = F.sum("policies").over(Window.partitionBy("start_year"))
    return (grouped.select("start_year", "status", F.col("policies").cast("long"), "total_premium",
                           rounded_ratio(F.col("policies") * 100, year_total).alias("policy_share"))
            .orderBy(F.col("start_year").asc_nulls_last(), F.col("status").asc_nulls_last()))
