"""Expected claims, claim-free time, credible loss ratios and the range of the claims reserve."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions.columns import age_band, iso_date
from claimscope.plans.reviews import city_key, claims_by_start_year
from claimscope.session import checkpointed


def time_to_first_claim(policies: DataFrame, claims: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of policies still without a claim by days since their start, per policy type (Kaplan-Meier).

    A policy is watched from its start to its first claim, else to ``as_of``.  One
    that had no claim so far counts as at risk for as long as it was watched.
    """
    end = F.lit(as_of)
    held = policies.select("policy_id", "policy_type", iso_date("start_date").alias("start")).where(F.col("start") <= end)
    # a policy has at most one row per day, however many claims it has
    dated = claims.select("policy_id", iso_date("claim_date").alias("date")).where(F.col("date") <= end).distinct()
    first = (held.join(dated, "policy_id").where("date >= start").groupBy("policy_id").agg(F.min("date").alias("first")))
    watched = held.join(first, "policy_id", "left").groupBy(
        "policy_type", F.datediff(F.coalesce("first", end), "start").alias("day")).agg(
        F.count("*").alias("ended"), F.count("first").alias("first_claims"))
    # from here on there is one row per policy type and day
    later = Window.partitionBy("policy_type").orderBy(F.desc("day"))
    earlier = Window.partitionBy("policy_type").orderBy("day")
    return (watched.withColumn("at_risk", F.sum("ended").over(later)).where("first_claims > 0")
            .withColumn("claim_free_share", F.product(1 - F.col("first_claims") / F.col("at_risk")).over(earlier))
            .select("policy_type", "day", "at_risk", "first_claims", "claim_free_share"))


def _fit_to_margins(claims: np.ndarray, exposure: np.ndarray, groupings: list[np.ndarray], closeness: float = 1e-7) -> np.ndarray:
    """Expected claims of each cell: exposure times one factor per grouping, with the claims of every group met.

    These are the fitted values of a Poisson regression on the groupings with the exposure as offset.
    """
    expected = exposure.astype(float)
    for _ in range(10_000):
        change = 0.0
        for group in groupings:
            wanted, got = np.bincount(group, claims), np.bincount(group, expected)
            factor = np.divide(wanted, got, out=np.zeros_like(got), where=got > 0)
            change = max(change, float(np.abs(factor[got > 0] - 1).max(initial=0)))
            expected = expected * factor[group]
        if change < closeness:
            break
    return expected


def expected_claim_frequency(policies: DataFrame, customers: DataFrame, claims: DataFrame, as_of: dt.date) -> DataFrame:
    """Claims of each policy against those expected of its type, age group and start year.

    Only sums per type, age group and start year reach the driver; their factors
    are fitted there and sent back as one rate per such cell.
    """
    end = F.lit(as_of)
    held = policies.select("policy_id", "customer_id", "policy_type", iso_date("start_date").alias("start")).where(F.col("start") < end)
    per_day = (claims.dropDuplicates(["claim_id"]).select("policy_id", iso_date("claim_date").alias("date")).where(F.col("date") <= end)
               .groupBy("policy_id", "date").agg(F.count("*").alias("n")))
    counted = held.join(per_day, "policy_id").where("date >= start").groupBy("policy_id").agg(F.sum("n").alias("claims"))
    cell = ["policy_type", "age_group", "start_year"]
    rows = checkpointed(
        held.join(customers.select("customer_id", "age"), "customer_id", "left").join(counted, "policy_id", "left")
        .select("policy_id", "policy_type", age_band("age").alias("age_group"), F.year("start").alias("start_year"),
                (F.datediff(end, "start") / 365.25).alias("exposure_years"), F.coalesce("claims", F.lit(0)).alias("claims")))
    cells = rows.groupBy(*cell).agg(F.sum("exposure_years").alias("exposure"), F.sum("claims").alias("claims")).toPandas()
    groupings = [pd.factorize(cells[c], use_na_sentinel=False)[0] for c in cell]
    rate = _fit_to_margins(cells["claims"].to_numpy(float), cells["exposure"].to_numpy(float), groupings) / cells["exposure"].to_numpy(float)
    rates = rows.sparkSession.createDataFrame(
        [(None if pd.isna(t) else t, g, int(y), float(r)) for t, g, y, r in zip(*[cells[c] for c in cell], rate)],
        "_type string, age_group string, start_year int, rate double")
    joined = rows.join(F.broadcast(rates), ["age_group", "start_year"]).where(F.col("policy_type").eqNullSafe(F.col("_type")))
    return joined.select("policy_id", "exposure_years", "claims", (F.col("exposure_years") * F.col("rate")).alias("expected_claims"))


def stabilised_loss_ratios(customers: DataFrame, policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Loss ratio per city and policy type, drawn towards the whole book's where a group is small.

    Active policies with a premium count, weighted by it.  The credibility of a
    group grows with its premium; how fast depends on how much policies differ
    within groups and groups from each other (Buehlmann and Straub's model).
    """
    lost = claims.dropDuplicates(["claim_id"]).groupBy("policy_id").agg(F.sum("claim_amount").alias("lost"))
    held = (policies.where("status = 'ACTIVE' AND annual_premium > 0").select("policy_id", "customer_id", "policy_type", "annual_premium")
            .join(customers.select("customer_id", city_key("city").alias("city")), "customer_id").join(lost, "policy_id", "left"))
    loss, premium = F.coalesce("lost", F.lit(0)), F.col("annual_premium").cast("double")
    groups = checkpointed(held.groupBy("city", "policy_type").agg(
        F.count("*").alias("policies"), F.sum("annual_premium").cast("decimal(38,2)").alias("premium"), F.sum(loss).alias("loss"),
        F.sum(loss.cast("double") ** 2 / premium).alias("squares")))
    w, ratio = F.col("premium").cast("double"), F.col("loss").cast("double") / F.col("premium").cast("double")
    book = groups.agg(F.count("*").alias("g"), F.sum("policies").alias("n"), F.sum(w).alias("t"), F.sum("loss").cast("double").alias("loss"),
                      F.sum(F.col("squares") - w * ratio ** 2).alias("within"), F.sum(w ** 2).alias("t2"), F.sum(w * ratio ** 2).alias("between"))
    mean = F.try_divide("loss", "t")
    spread = F.try_divide("within", F.col("n") - F.col("g"))
    differ = F.try_divide(F.col("between") - F.col("t") * mean ** 2 - (F.col("g") - 1) * spread, F.col("t") - F.col("t2") / F.col("t"))
    book = book.select(mean.alias("mean"), F.when(differ > 0, spread / differ).alias("needed"))  # one row
    credibility = F.coalesce(w / (w + F.col("needed")), F.lit(0.0))
    return (groups.crossJoin(F.broadcast(book))
            .select("city", "policy_type", "policies", "premium", ratio.alias("loss_ratio"), credibility.alias("credibility"),
                    (credibility * ratio + (1 - credibility) * F.col("mean")).alias("stabilised_ratio")))


POISSON_SHARES = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 19)]))  # of at most 0, 1, 2, ... with a mean of 1


def _repetitions(keys: np.ndarray, redraws: int, seed: int) -> np.ndarray:
    """How often each policy counts in each redraw: Poisson numbers with mean 1, hashed from its key."""
    x = keys.astype(np.uint64)[:, None] + (np.arange(redraws, dtype=np.uint64) + np.uint64(seed * redraws + 1)) * np.uint64(0x9E3779B97F4A7C15)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(factor)
    return np.searchsorted(POISSON_SHARES, (x >> np.uint64(11)) / float(1 << 53), "right").astype(float)


def _reserves(paid: np.ndarray) -> np.ndarray:
    """Reserve of each start year, oldest first, from claims by start year, lag and redraw (chain ladder)."""
    years = len(paid)
    total = np.cumsum(paid, axis=1)
    growth = np.ones_like(total[:, 0])
    for lag in range(years - 1):
        known = years - 1 - lag  # start years whose next lag is over
        before, after = total[:known, lag].sum(axis=0), total[:known, lag + 1].sum(axis=0)
        growth[known:] *= np.divide(after, before, out=np.ones_like(after), where=before != 0)
    latest = total[np.arange(years), years - 1 - np.arange(years)]
    return latest * growth - latest


def claims_reserve_range(policies: DataFrame, claims: DataFrame, year: int, redraws: int = 1000, seed: int = 42) -> DataFrame:
    """The claims reserve per start year and in all, with the 5th and 95th percentile of what chance could make it.

    Each redraw lets every policy count a Poisson number of times.  Executors add up the
    redrawn claims; what reaches the driver is one list of sums per start year and
    lag, whatever the size of the book.
    """
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict = {}
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.iloc[start:start + 2000]
                times = _repetitions(part["key"].to_numpy(), redraws, seed)
                for cell, at in part.groupby(["start_year", "lag"]).indices.items():
                    amounts = part["amount"].to_numpy()[at]
                    drawn = np.append(amounts @ times[at], amounts.sum())  # the last counts every policy once
                    sums[cell] = sums.get(cell, 0) + drawn
        yield pd.DataFrame([(*cell, i, v) for cell, drawn in sums.items() for i, v in enumerate(drawn)],
                           columns=["start_year", "lag", "redraw", "amount"])

    started, paid = claims_by_start_year(policies, claims, year)
    first = started.agg(F.min("start_year")).first()[0]
    rows = paid.select("start_year", "lag", F.xxhash64("policy_id").alias("key"), F.col("amount").cast("double").alias("amount")).where("amount IS NOT NULL")
    drawn = (rows.mapInPandas(add_up, "start_year int, lag int, redraw int, amount double")
             .groupBy("start_year", "lag", "redraw").agg(F.sum("amount").alias("amount")).toPandas())
    schema = "start_year int, reserve double, low double, high double"
    if first is None:
        return policies.sparkSession.createDataFrame([(None, 0.0, 0.0, 0.0)], schema)
    table = np.zeros((year - first + 1, year - first + 1, redraws + 1))
    table[drawn["start_year"] - first, drawn["lag"], drawn["redraw"]] = drawn["amount"]
    reserves = _reserves(table)
    present = sorted(r.start_year for r in started.select("start_year").distinct().collect())
    lines = [(y, reserves[y - first]) for y in present] + [(None, reserves.sum(axis=0))]
    return policies.sparkSession.createDataFrame(
        [(y, float(r[-1]), *map(float, np.quantile(r[:-1], [0.05, 0.95]))) for y, r in lines], schema)
