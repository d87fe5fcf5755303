"""Approximate jobs stay within their stated tolerance of the exact answers."""

import bisect
import os

import pytest
from pyspark.sql import functions as F

from claimscope import jobs
from book_testing import book_dir

BOOKS = [b for b in ("sf0.001", "odd") if os.path.isdir(book_dir(b))]


@pytest.mark.parametrize("book", BOOKS)
def test_approx_distinct_customers_within_five_percent(spark, book):
    exact = {(r[0], r[1]): r for r in jobs.premium_by_demographics(spark, book_dir(book)).collect()}
    approx = {(r[0], r[1]): r for r in jobs.approx_premium_by_demographics(spark, book_dir(book)).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert a["avg_premium"] == e["avg_premium"]
        assert a["customer_count"] >= 1
        assert abs(a["customer_count"] - e["customer_count"]) <= 0.05 * e["customer_count"]


@pytest.mark.parametrize("book", BOOKS)
def test_approx_fraud_quartiles_are_near_rank_values(spark, book):
    rows = jobs.fraudulent_claims(spark, book_dir(book)).where(F.col("claim_amount").isNotNull())
    groups = {}
    for r in rows.select("detected_by", F.col("claim_amount").cast("double")).collect():
        groups.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_fraud_amount_quartiles(spark, book_dir(book)).collect():
        vals = sorted(groups[r["detected_by"]])
        n = len(vals)
        assert r["q1"] <= r["median"] <= r["q3"]
        for p, v in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert v in vals
            lo, hi = bisect.bisect_left(vals, v), bisect.bisect_right(vals, v) - 1
            target = p * (n - 1)
            slack = 0.01 * n + 1
            assert lo - slack <= target <= hi + slack


@pytest.mark.parametrize("book", BOOKS)
def test_approx_outliers_agree_away_from_the_fences(spark, book):
    exact = jobs.iqr_outliers(spark, book_dir(book)).collect()
    approx = jobs.approx_iqr_outliers(spark, book_dir(book)).collect()
    assert len(exact) == len(approx)
    groups = {}
    for r in exact:
        groups.setdefault(r["policy_type"], []).append(float(r["claim_amount"]))

    def admissible(vals, p):
        # order statistics whose rank is within 0.1% of n (and one rank) of the exact position
        n = len(vals)
        pos, slack = p * (n - 1), 0.001 * n + 1
        return [v for i, v in enumerate(vals) if abs(i - pos) <= slack]

    bounds = {}
    for g, vals in groups.items():
        vals.sort()
        fences = [(a - 1.5 * (b - a), b + 1.5 * (b - a))
                  for a in admissible(vals, 0.25) for b in admissible(vals, 0.75)]
        bounds[g] = (min(lo for lo, _ in fences), max(lo for lo, _ in fences),
                     min(hi for _, hi in fences), max(hi for _, hi in fences))
    flags = {}
    for r in approx:
        flags.setdefault(r["claim_id"], set()).add(r["is_outlier"])
    for r in exact:
        low_min, low_max, up_min, up_max = bounds[r["policy_type"]]
        amount = float(r["claim_amount"])
        if amount < low_min or amount > up_max:
            assert flags[r["claim_id"]] == {True}
        elif low_max < amount < up_min:
            assert flags[r["claim_id"]] == {False}
