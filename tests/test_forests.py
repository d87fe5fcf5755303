"""Forests that score rows by trees which never saw them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimscope.operators.forests import BINS, best_splits, fit_forests
from claimscope.plans import investigation
from claimscope.sources.schemas import BOOK_SCHEMAS


def scores(rows):
    forests = fit_forests(rows, ["a", "b"], "id", "fold", "label", folds=2, trees=8, depth=3)
    return {r.id: r.score for r in rows.select("id", forests.score("fold", ["a", "b"]).alias("score")).collect()}


def test_scores_depend_on_the_rows_of_other_folds_alone(spark):
    rows = spark.range(3000).select(
        "id", (F.col("id") % 2).cast("int").alias("fold"), (F.xxhash64("id") % 25).cast("double").alias("a"), F.lit(1.0).alias("b"))
    rows = rows.withColumn("label", F.when(F.col("id") % 3 > 0, (F.abs("a") < 10).cast("int")))
    found = scores(rows)
    values = {r.id: abs(r.a) < 10 for r in rows.collect()}
    assert len(found) == 3000 and all((found[i] > 0.5) == positive for i, positive in values.items())
    # however the rows are dealt over tasks
    assert scores(rows.repartition(5, "a")) == found
    turned = scores(rows.withColumn("label", F.when(F.col("fold") == 0, 1 - F.col("label")).otherwise(F.col("label"))))
    assert all(turned[i] == found[i] for i in found if i % 2 == 0) and any(turned[i] != found[i] for i in found if i % 2)


def test_best_splits_equal_a_search_through_all():
    sums = np.random.default_rng(1).integers(0, 9, (5, 3, BINS, 2))
    sums[:, 1:] = sums[:, :1, ::-1]  # each feature deals the same rows
    sums[3], sums[4, ..., 1] = 0, 0  # a node without rows, and one with a single label
    tried = np.arange(15).reshape(5, 3)
    feature, last, left, right = best_splits(sums, tried, 20)

    def impurity(n):
        return n.sum() - (n ** 2).sum() / n.sum()

    for node in range(3):
        best = min((impurity(cut[:k].sum(0)) + impurity(cut[k:].sum(0)), f, k - 1) for f, cut in enumerate(sums[node]) for k in range(1, BINS)
                   if min(cut[:k].sum(), cut[k:].sum()) >= 20)
        cut = sums[node, feature[node] - 3 * node]
        sides = cut[:last[node] + 1].sum(0), cut[last[node] + 1:].sum(0)
        assert sum(map(impurity, sides)) == pytest.approx(best[0])
        assert [left[node], right[node]] == [pytest.approx(s[1] / s.sum()) for s in sides]
    assert list(last[3:]) == [BINS, BINS] and np.isnan(left[3]) and left[4] == right[4] == 0


def test_claims_meet_their_policy_without_sorting(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(investigation, "checkpointed", lambda frame: plans.append(frame._jdf.queryExecution().sparkPlan().toString()) or frame)
    investigation.claim_features(*[spark.createDataFrame([], BOOK_SCHEMAS[t]) for t in ("claims", "policies", "customers", "fraud_detection")])
    assert "ShuffledHashJoin [policy_id" in plans[0] and "SortAggregate" not in plans[0]
