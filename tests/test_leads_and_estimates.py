"""Investigation leads, estimates and repairs against plain Python versions."""

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from claimscope import jobs
from claimscope.operators.components import connected_components
from claimscope.plans import investigation
from claimscope.plans.reviews import claims_by_start_year
from claimscope.sources.tables import Book, typed_claims, typed_policies
from book_testing import book_dir

AS_OF = dt.date(2025, 8, 11)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def book(request, spark):
    """The rows of a book, claims once each, with real dates."""
    folder = book_dir(request.param)
    tables = Book(spark, folder)
    return SimpleNamespace(
        folder=folder, customers={r.customer_id: r for r in tables.customers.collect()},
        policies={r.policy_id: r for r in typed_policies(tables.policies).collect()},
        claims={r.claim_id: r for r in typed_claims(tables.claims).collect()}, checks=tables.fraud_detection.collect())


def test_components_of_long_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 150)] + [(200, 200), (301, 300), (302, 301), (300, 302)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 150)} | {i: 300 for i in (300, 301, 302)}


def _near(a, b):
    """Equal, or equal after one insertion, deletion, replacement or swap of neighbours."""
    if len(a) > len(b):
        a, b = b, a
    edits = {a[:i] + b[i] + a[i:] for i in range(len(b)) if len(b) > len(a)}
    if len(a) == len(b):
        edits = {a[:i] + b[i] + a[i + 1:] for i in range(len(a))} | {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    return a == b or b in edits


def test_likely_duplicates_equal_a_comparison_of_all_pairs(spark, book):
    groups = defaultdict(list)
    for r in book.customers.values():
        name, city = (" ".join((t or "").lower().split()) for t in (r.name, r.city))
        if name and city and r.age is not None:
            groups[r.age, city].append((name, r.customer_id))
    links = [(x[1], y[1]) for g in groups.values() for x, y in itertools.combinations(g, 2) if _near(x[0], y[0])]
    person = {c: c for link in links for c in link}
    for _ in person:
        person |= {c: min(person[a], person[b]) for a, b in links for c in (a, b)}
        if all(person[a] == person[b] for a, b in links):
            break
    sizes = Counter(person.values())
    rows = jobs.likely_duplicate_customers(spark, book.folder).collect()
    assert {r.customer_id: (r.person_id, r.customers, r.name) for r in rows} == {
        c: (p, sizes[p], book.customers[c].name) for c, p in person.items()}


def test_typing_errors_of_made_up_names(spark):
    names = ["Ann Lee", "ANN  LEE", "Ann Le", "Anne Lee", "Ann Lex", "nAn Lee", "Ann Eel", "Bob", "Bobby", "Ünal", "Unal", "x", "y", "yx"]
    rows = [(i, n, 30, "Oslo") for i, n in enumerate(names)] + [(50, "Ann Lee", 31, "Oslo"), (51, None, 30, "Oslo"), (52, " ", 30, "Oslo"), (53, "Ann Lee", 30, None)]
    found = investigation.likely_duplicate_customers(spark.createDataFrame(rows, "customer_id long, name string, age int, city string")).collect()
    assert {r.customer_id: r.person_id for r in found} == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 0, 9: 9, 10: 9, 11: 11, 12: 11, 13: 11}


def test_claim_bursts_equal_a_walk_through_each_customers_claims(spark, book):
    verdicts = defaultdict(set)
    for r in book.checks:
        verdicts[r.claim_id] |= {r.is_fraudulent} - {None}
    history = defaultdict(list)
    for c in book.claims.values():
        policy = book.policies.get(c.policy_id)
        if c.claim_date and policy and policy.customer_id is not None:
            history[policy.customer_id].append(c)
    expected = set()
    for customer, claims in history.items():
        claims.sort(key=lambda c: c.claim_date)
        cuts = [i for i in range(1, len(claims)) if (claims[i].claim_date - claims[i - 1].claim_date).days > 30]
        for a, b in zip([0, *cuts], [*cuts, len(claims)]):
            run = claims[a:b]
            if len(run) > 2:
                amounts = [c.claim_amount for c in run if c.claim_amount is not None]
                expected.add((customer, run[0].claim_date, run[-1].claim_date, len(run), len({c.policy_id for c in run}), sum(amounts) if amounts else None,
                              sum(bool(verdicts[c.claim_id]) for c in run), sum(True in verdicts[c.claim_id] for c in run)))
    assert {tuple(r) for r in jobs.claim_bursts(spark, book.folder).collect()} == expected


def test_fraud_scores_cover_every_claim_and_never_see_its_own_label(spark, book):
    tables = Book(spark, book.folder)
    rows = jobs.claim_fraud_scores(spark, book.folder).collect()
    verdicts = defaultdict(set)
    for r in book.checks:
        verdicts[r.claim_id] |= {r.is_fraudulent} - {None}
    assert {r.claim_id: r.is_fraud for r in rows} == {c: True in verdicts[c] if verdicts[c] else None for c in book.claims}
    assert len(rows) == len(book.claims) and all(0 <= r.fraud_probability <= 1 for r in rows)
    fold = F.pmod(F.xxhash64("claim_id"), F.lit(investigation.FOLDS)) == 0
    turned = tables.fraud_detection.withColumn("is_fraudulent", F.when(fold, ~F.col("is_fraudulent")).otherwise(F.col("is_fraudulent")))
    again = investigation.claim_fraud_scores(tables.claims, tables.policies, tables.customers, turned)
    first = {r.claim_id for r in tables.claims.where(fold).collect()}
    before = {r.claim_id: r.fraud_probability for r in rows}
    assert all(before[r.claim_id] == pytest.approx(r.fraud_probability) for r in again.collect() if r.claim_id in first)


def test_fraud_scores_rank_frauds_first(spark):
    scored = jobs.claim_fraud_scores(spark, book_dir("sf0.01")).where("is_fraud IS NOT NULL")
    scored = scored.select("fraud_probability", F.col("is_fraud").cast("double").alias("label"))
    assert BinaryClassificationEvaluator(rawPredictionCol="fraud_probability", numBins=0).evaluate(scored) > 0.53


def test_fraud_scores_without_two_kinds_of_labels(spark, book):
    tables = Book(spark, book.folder)
    for checks, score in (("is_fraudulent", 1.0), ("NOT is_fraudulent", 0.0), ("false", 0.0)):
        rows = investigation.claim_fraud_scores(tables.claims, tables.policies, tables.customers, tables.fraud_detection.where(checks))
        assert {r.fraud_probability for r in rows.select("fraud_probability").distinct().collect()} == {score}


def _first_claims(book):
    first = {}
    for c in book.claims.values():
        p = book.policies.get(c.policy_id)
        if p and p.start_date and c.claim_date and p.start_date <= c.claim_date <= AS_OF:
            first[p.policy_id] = min(first.get(p.policy_id, c.claim_date), c.claim_date)
    return first


def test_time_to_first_claim_equals_a_day_by_day_count(spark, book):
    first, watched = _first_claims(book), defaultdict(list)
    for p in book.policies.values():
        if p.start_date and p.start_date <= AS_OF:
            watched[p.policy_type].append(((first.get(p.policy_id, AS_OF) - p.start_date).days, p.policy_id in first))
    expected = {}
    for kind, ends in watched.items():
        share = 1.0
        for day, n in sorted(Counter(d for d, claimed in ends if claimed).items()):
            at_risk = sum(d >= day for d, _ in ends)
            share *= 1 - n / at_risk
            expected[kind, day] = (at_risk, n, pytest.approx(share))
    rows = jobs.time_to_first_claim(spark, book.folder, AS_OF).collect()
    assert {(r.policy_type, r.day): (r.at_risk, r.first_claims, r.claim_free_share) for r in rows} == expected


def test_expected_claims_meet_every_margin_by_one_factor_each(spark, book):
    rows = {r.policy_id: r for r in jobs.expected_claim_frequency(spark, book.folder, AS_OF).collect()}
    held = {i: p for i, p in book.policies.items() if p.start_date and p.start_date < AS_OF}
    claims = Counter(c.policy_id for c in book.claims.values()
                     if c.policy_id in held and c.claim_date and held[c.policy_id].start_date <= c.claim_date <= AS_OF)
    assert {i: (r.exposure_years, r.claims) for i, r in rows.items()} == {
        i: (pytest.approx((AS_OF - p.start_date).days / 365.25), claims[i]) for i, p in held.items()}

    def age_group(p):
        age = getattr(book.customers.get(p.customer_id), "age", None) or 0
        return "Young" if 18 <= age <= 30 else "Middle" if 31 <= age <= 50 else "Senior" if age > 50 else "Other"

    cells = defaultdict(set)
    for group in (lambda p: p.policy_type, age_group, lambda p: p.start_date.year):
        sums = defaultdict(lambda: [0.0, 0.0])
        for i, p in held.items():
            sums[group(p)][0] += rows[i].expected_claims
            sums[group(p)][1] += rows[i].claims
        assert all(a == pytest.approx(b, rel=1e-4) for a, b in sums.values())
    for i, p in held.items():
        cells[p.policy_type, age_group(p), p.start_date.year].add(round(rows[i].expected_claims / rows[i].exposure_years, 9))
    rate = {c: max(v) for c, v in cells.items()}
    assert all(max(v) - min(v) < 1e-8 for v in cells.values())
    for (t, a, y), (u, b, z) in itertools.islice(itertools.combinations(rate, 2), 20000):  # rates are products of factors
        if (t, b, y) in rate and (u, a, z) in rate:
            assert rate[t, a, y] * rate[u, b, z] == pytest.approx(rate[t, b, y] * rate[u, a, z], abs=1e-5)


def test_stabilised_ratios_equal_the_formulas(spark, book):
    lost = defaultdict(float)
    for c in book.claims.values():
        lost[c.policy_id] += float(c.claim_amount or 0)
    groups = defaultdict(list)
    for p in book.policies.values():
        if p.status == "ACTIVE" and p.annual_premium and p.annual_premium > 0 and p.customer_id in book.customers:
            city = (book.customers[p.customer_id].city or "").strip(" ").upper() or None
            groups[city, p.policy_type].append((float(p.annual_premium), lost[p.policy_id]))
    premium = {k: sum(w for w, _ in v) for k, v in groups.items()}
    ratio = {k: sum(x for _, x in v) / premium[k] for k, v in groups.items()}
    total, n, g = sum(premium.values()), sum(map(len, groups.values())), len(groups)
    mean = sum(x for v in groups.values() for _, x in v) / total
    s = sum(w * (x / w - ratio[k]) ** 2 for k, v in groups.items() for w, x in v) / (n - g)
    v = (sum(premium[k] * (ratio[k] - mean) ** 2 for k in groups) - (g - 1) * s) / (total - sum(w * w for w in premium.values()) / total)
    trust = {k: premium[k] / (premium[k] + s / v) if v > 0 else 0.0 for k in groups}
    rows = jobs.stabilised_loss_ratios(spark, book.folder).collect()
    assert {(r.city, r.policy_type): (r.policies, float(r.premium), r.loss_ratio, r.credibility, r.stabilised_ratio) for r in rows} == {
        k: (len(groups[k]), *(pytest.approx(x) for x in (premium[k], ratio[k], trust[k], trust[k] * ratio[k] + (1 - trust[k]) * mean))) for k in groups}


def test_reserve_range_covers_plain_redraws(spark, book):
    estimate = {r.start_year: r.reserve for r in jobs.claims_reserve_estimate(spark, book.folder).collect()}
    rows = {r.start_year: r for r in jobs.claims_reserve_range(spark, book.folder).collect()}
    assert {y: r.reserve for y, r in rows.items() if y} == {y: pytest.approx(x, abs=1e-3) for y, x in estimate.items()}
    assert rows[None].reserve == pytest.approx(sum(estimate.values()))
    tables = Book(spark, book.folder)
    paid = claims_by_start_year(tables.policies, tables.claims, 2024)[1].where("amount IS NOT NULL").toPandas()
    codes, draw, years, drawn = paid["policy_id"].factorize()[0], np.random.default_rng(1), sorted(estimate), defaultdict(list)
    for _ in range(1500):
        times = draw.poisson(1, codes.max() + 1)[codes] * paid["amount"].to_numpy(float)
        total = np.zeros((len(years), 2025 - years[0]))
        np.add.at(total, (np.searchsorted(years, paid["start_year"]), paid["lag"].to_numpy()), times)
        total, whole = total.cumsum(axis=1), 0.0
        factors = []
        for lag in range(2024 - years[0]):
            known = [i for i, y in enumerate(years) if y + lag < 2024]
            before = sum(total[i, lag] for i in known)
            factors.append(sum(total[i, lag + 1] for i in known) / before if before else 1.0)
        for i, y in enumerate(years):
            reserve = total[i, 2024 - y] * (math.prod(factors[2024 - y:]) - 1)
            drawn[y].append(reserve)
            whole += reserve
        drawn[None].append(whole)
    for y, values in drawn.items():
        below, high = np.mean(np.array(values) < rows[y].low - 1e-6), np.mean(np.array(values) < rows[y].high - 1e-6)
        assert rows[y].low <= rows[y].high and (y == years[0] or (0.02 < below < 0.08 and 0.92 < high < 0.98))


def test_repaired_claims_and_their_table(spark, book, tmp_path):
    numbers = defaultdict(list)
    for p in book.policies.values():
        numbers[p.policy_number].append(p.policy_id)

    def repair(c):
        if c.policy_id in book.policies:
            return c.claim_id, c.policy_id, c.policy_id, "kept"
        found = numbers.get(c.policy_number, []) if c.policy_number is not None else []
        return (c.claim_id, c.policy_id, found[0], "repaired") if len(found) == 1 else (c.claim_id, c.policy_id, c.policy_id, "unresolved")

    stored = Book(spark, book.folder).claims
    out = str(tmp_path / "claims.parquet")
    assert Counter(tuple(r) for r in jobs.repaired_claims(spark, book.folder, out).collect()) == Counter(map(repair, stored.collect()))
    written = spark.read.parquet(out)
    assert written.dtypes == stored.dtypes and written.count() == stored.count()
    Book(spark, book.folder).policies.write.parquet(str(tmp_path / "policies.parquet"))
    again = jobs.repaired_claims(spark, str(tmp_path), str(tmp_path / "again.parquet"))
    assert again.where("outcome = 'repaired' OR NOT policy_id <=> stored_policy_id").count() == 0


def test_drift_equals_a_plain_comparison(spark, book):
    tables = [Book(spark, book.folder).stored(n).toPandas() for n in ("training_rows", "scoring_rows")]

    def held(column):
        if column.name in ("F15", "F16"):
            days = [dt.date.fromisoformat(v).toordinal() if _is_date(v) else None for v in column]
            return [d for d in days if d is not None]
        return column.dropna().tolist()

    def _is_date(text):
        try:
            return len(text) == 10 and bool(dt.date.fromisoformat(text))
        except (TypeError, ValueError):
            return False

    rows = {r.feature: tuple(r)[1:] for r in jobs.scoring_drift_report(spark, book.folder).collect()}
    assert set(rows) == set(tables[1].columns) - {"Index"}
    for name, got in rows.items():
        first, second = (held(t[name]) for t in tables)
        missing = [1 - len(v) / len(t) for v, t in zip((first, second), tables)]
        if isinstance(first[0], (str, bool)):
            a, b = Counter(first), Counter(second)
            drift = sum(abs(a[v] / len(first) - b[v] / len(second)) for v in a | b) / 2
        else:
            at = np.array(sorted({*first, *second}))
            drift = np.abs(np.searchsorted(sorted(first), at, "right") / len(first) - np.searchsorted(sorted(second), at, "right") / len(second)).max()
        assert got == pytest.approx((*missing, drift), abs=1e-9), name
