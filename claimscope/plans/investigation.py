"""Leads for investigators: likely fraud, bursts of claims, customers entered twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions.columns import iso_date, nan_to_null
from claimscope.operators.components import connected_components
from claimscope.operators.forests import fit_forests
from claimscope.session import checkpointed, task_count

FOLDS = 3
UNKNOWN = -1e6  # a missing feature: below any real value, so that a tree can set it apart


def verdicts(fraud: DataFrame) -> DataFrame:
    """Whether any check of a claim found fraud, for claims with at least one verdict."""
    return fraud.where("is_fraudulent IS NOT NULL").groupBy("claim_id").agg(F.max("is_fraudulent").alias("is_fraud"))


def claim_features(claims: DataFrame, policies: DataFrame, customers: DataFrame, fraud: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per claim id with its verdict and numeric features of the claim, its policy and its customer.

    An amount is also set against those of its claim type, since what is normal
    differs by type.  Missing and absurd values become a number of their own.
    """
    def code(text: str) -> Column:
        return F.pmod(F.xxhash64(F.upper(F.trim(text))), F.lit(32))

    # numbers and dates, unlike texts, are grouped without sorting
    one = (claims.select(
        "claim_id", "policy_id", F.xxhash64("claim_type").alias("type"), code("claim_type").alias("claim_type"),
        code("status").alias("claim_status"), iso_date("claim_date").alias("claim_date"),
        F.when(F.col("claim_amount") > 0, F.log(F.col("claim_amount").cast("double"))).alias("amount"))
        .repartition(task_count(claims), "claim_id").dropDuplicates(["claim_id"]))
    # counted per policy before it meets the claims
    often = claims.groupBy("policy_id").agg(F.count_distinct("claim_id").alias("policy_claims"))
    held = policies.join(often, "policy_id", "left").join(customers.select("customer_id", "age"), "customer_id", "left").select(
        "policy_id", code("policy_type").alias("policy_type"), F.col("annual_premium").cast("double").alias("premium"),
        F.when(F.col("coverage_amount") > 0, F.log(F.col("coverage_amount").cast("double"))).alias("coverage"),
        iso_date("start_date").alias("start_date"), "policy_claims", F.when(F.col("age").between(18, 110), F.col("age")).alias("age"))
    # hash joins hold only verdicts and policies in memory, never a fleet policy's claims
    joined = checkpointed(one.join(verdicts(fraud).hint("shuffle_hash"), "claim_id", "left").join(held.hint("shuffle_hash"), "policy_id", "left").select(
        "claim_id", "is_fraud", "type", "claim_type", "claim_status", "policy_type", "amount", "coverage", "premium",
        F.datediff("claim_date", "start_date").alias("days_insured"), "policy_claims", "age"))
    # a few rows, one per claim type
    usual = joined.groupBy("type").agg(F.avg("amount").alias("mean"), F.stddev_pop("amount").alias("spread"))
    features = {
        "amount": F.col("amount"),
        "amount_for_type": F.try_divide(F.col("amount") - F.col("mean"), F.col("spread")),
        "amount_to_coverage": F.col("amount") - F.col("coverage"),
        **{n: F.col(n) for n in ("premium", "days_insured", "policy_claims", "age", "claim_type", "claim_status", "policy_type")},
    }
    return joined.join(F.broadcast(usual), "type").select(
        "claim_id", "is_fraud", *[F.coalesce(nan_to_null(c.cast("double")), F.lit(UNKNOWN)).alias(f"f_{n}") for n, c in features.items()]), [
        f"f_{n}" for n in features]


def claim_fraud_scores(claims: DataFrame, policies: DataFrame, customers: DataFrame, fraud: DataFrame) -> DataFrame:
    """How likely each claim is fraud, learned from the checked ones.

    Claims are dealt into folds by a hash of their id.  The claims of a fold are
    scored by a random forest fitted on the labelled claims of the other folds, so
    no claim is scored by a model that saw it.  Where those hold one class or
    none, the score is their share of frauds, 0 without any.
    """
    features, names = claim_features(claims, policies, customers, fraud)
    rows = features.withColumns({"fold": F.pmod(F.xxhash64("claim_id"), F.lit(FOLDS)).cast("int"), "label": F.col("is_fraud").cast("int")})
    forests = fit_forests(rows, names, key="claim_id", fold="fold", label="label", folds=FOLDS)
    return rows.select("claim_id", forests.score("fold", names).alias("fraud_probability"), "is_fraud")


def customer_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Each dated claim once, with the customer of its policy; others are left out."""
    # dates, unlike texts, are grouped without sorting
    dated = (claims.select("claim_id", "policy_id", iso_date("claim_date").alias("claim_date"), "claim_amount")
             .repartition(task_count(claims), "claim_id").dropDuplicates(["claim_id"]))
    held = policies.where("customer_id IS NOT NULL").select("policy_id", "customer_id")
    # a hash join holds only policies in memory, never a fleet policy's claims
    return dated.where("claim_date IS NOT NULL").join(held.hint("shuffle_hash"), "policy_id")


def claim_bursts(claims: DataFrame, policies: DataFrame, fraud: DataFrame, gap_days: int = 30, least: int = 3) -> DataFrame:
    """Runs of at least ``least`` claims of one customer, none more than ``gap_days`` after the one before.

    Runs are found over a customer's distinct claim days.  A fleet customer with a
    tenth of all claims has no more days than the calendar, so no window grows
    with the number of claims.
    """
    rows = (customer_claims(claims, policies).join(verdicts(fraud), "claim_id", "left")
            .groupBy("customer_id", "claim_date", "policy_id")
            .agg(F.count("*").alias("claims"), F.sum("claim_amount").alias("amount"), F.count("is_fraud").alias("checked"),
                 F.count_if("is_fraud").alias("frauds")))
    rows = checkpointed(rows)
    by_day = Window.partitionBy("customer_id").orderBy("claim_date")
    starts = F.coalesce(F.datediff("claim_date", F.lag("claim_date").over(by_day)) > gap_days, F.lit(True))
    days = (rows.select("customer_id", "claim_date").distinct().withColumn("starts", F.when(starts, F.col("claim_date")))
            .select("customer_id", "claim_date", F.max("starts").over(by_day).alias("first_claim")))
    return (rows.join(days, ["customer_id", "claim_date"]).groupBy("customer_id", "first_claim", "policy_id")
            .agg(F.max("claim_date").alias("last_claim"), *[F.sum(c).alias(c) for c in ("claims", "amount", "checked", "frauds")])
            .groupBy("customer_id", "first_claim")
            .agg(F.max("last_claim").alias("last_claim"), F.sum("claims").alias("claims"), F.count("*").alias("policies"),
                 F.sum("amount").cast("decimal(38,2)").alias("claim_total"), F.sum("checked").alias("checked"), F.sum("frauds").alias("frauds"))
            .where(F.col("claims") >= least))


def _one_edit_apart(a: str, b: str) -> Column:
    """Whether two different texts become equal by one insertion, deletion, replacement or swap of neighbours."""
    return F.expr(f"""
        levenshtein({a}, {b}, 1) = 1 OR length({a}) = length({b}) AND levenshtein({a}, {b}, 2) = 2 AND exists(
            sequence(1, length({a}) - 1), i -> substr({a}, i, 1) != substr({b}, i, 1)
                AND {a} = concat(substr({b}, 1, i - 1), substr({b}, i + 1, 1), substr({b}, i, 1), substr({b}, i + 2)))""")


def likely_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customers of one age and city whose names are equal or one typing error apart, directly or through others.

    Two such names are equal or share a text that is either of them with at most
    one character left out, so only names that share one are compared.  Equal
    names are one name until the end, however many customers bear it.
    """
    def plain(column: str) -> Column:
        return F.nullif(F.trim(F.regexp_replace(F.lower(column), r"(?U)\s+", " ")), F.lit(""))

    known = (customers.select("customer_id", F.col("name"), plain("name").alias("plain"), plain("city").alias("city"), "age")
             .where("plain IS NOT NULL AND city IS NOT NULL AND age IS NOT NULL"))
    names = checkpointed(known.groupBy("age", "city", "plain").agg(F.min("customer_id").alias("id")))
    shortened = F.transform(F.sequence(F.lit(1), F.length("plain")), lambda i: F.xxhash64(
        F.concat(F.substring("plain", F.lit(1), i - 1), F.substring("plain", i + 1, F.length("plain")))))
    keyed = names.withColumn("key", F.explode(F.array_distinct(F.array_append(shortened, F.xxhash64("plain")))))
    left, right = keyed, keyed.select("age", "city", "key", F.col("plain").alias("other"), F.col("id").alias("other_id"))
    links = (left.join(right, ["age", "city", "key"]).where("id < other_id").select("id", "other_id", "plain", "other").distinct()
             .where(_one_edit_apart("plain", "other")).select("id", "other_id"))
    persons = connected_components(links).select(F.col("node").alias("id"), "component")
    rows = (known.join(names, ["age", "city", "plain"]).join(persons, "id", "left")
            .select("customer_id", F.coalesce("component", "id").alias("person_id"), "name"))
    sizes = rows.groupBy("person_id").agg(F.count("*").alias("customers")).where("customers > 1")
    return rows.join(sizes, "person_id").select("customer_id", "person_id", "customers", "name")
