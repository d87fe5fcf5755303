import numpy as np
import pytest

from claimscope.operators.quantiles import approx_group_quantiles, exact_group_quantiles


def test_interpolated_quartiles_of_small_group(spark):
    df = spark.createDataFrame([("a", v) for v in (1.0, 2.0, 4.0, 10.0)], "g string, v double")
    row = exact_group_quantiles(df, ["g"], "v", [0.25, 0.75]).collect()[0]
    assert (row["n"], row["q0"], row["q1"]) == (4, 1.75, 5.5)


def test_every_small_size_and_a_large_group_match_numpy(spark):
    rng = np.random.default_rng(3)
    values = {n: rng.permutation(n).astype(float) for n in [*range(1, 40), 60_000]} | {0: np.full(500, 2.5)}
    df = spark.createDataFrame([(g, float(v)) for g, vs in values.items() for v in vs], "g int, v double")
    probs = [0.0, 0.1, 0.25, 1 / 3, 0.5, 0.75, 0.99, 1.0]
    got = {r["g"]: r for r in exact_group_quantiles(df, ["g"], "v", probs).collect()}
    assert set(got) == set(values)
    for g, vs in values.items():
        assert [got[g][f"q{i}"] for i in range(len(probs))] == pytest.approx(np.quantile(vs, probs), abs=1e-9), g


def test_matches_numpy_on_skewed_groups_with_duplicates_and_nulls(spark):
    rng = np.random.default_rng(7)
    rows = []
    # one hot group with many repeated values, a NULL-keyed group, a single-row group
    rows += [("hot", float(v)) for v in rng.choice([0.0, 5.0, 5.0, 7.5, 100.0], 3000)]
    rows += [("wide", float(v)) for v in rng.lognormal(8, 1.5, 1500).round(2)]
    rows += [(None, float(v)) for v in rng.normal(0, 1, 200)]
    rows += [("one", 42.0), ("wide", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r["g"]: r for r in exact_group_quantiles(df, ["g"], "v", probs, accuracy=200).collect()}
    for g in ("hot", "wide", None, "one"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g]["n"] == len(vals)
        for i, p in enumerate(probs):
            assert got[g][f"q{i}"] == pytest.approx(np.quantile(vals, p), rel=1e-12, abs=1e-12)


def test_approximate_quartiles_are_data_values_near_the_rank(spark):
    vals = [float(v) for v in range(1000)]
    df = spark.createDataFrame([("a", v) for v in vals], "g string, v double")
    row = approx_group_quantiles(df, ["g"], "v", [0.25, 0.75], accuracy=1000).collect()[0]
    assert row["q0"] in vals and abs(row["q0"] - 249.75) <= 2
    assert row["q1"] in vals and abs(row["q1"] - 749.25) <= 2
