from decimal import Decimal


from claimscope.plans import claims as C
from claimscope.sources.schemas import CLAIMS, CUSTOMERS, POLICIES


def book(spark, policies, claims, customers):
    return (spark.createDataFrame(claims, CLAIMS), spark.createDataFrame(policies, POLICIES),
            spark.createDataFrame(customers, CUSTOMERS))


def pol(pid, cid, coverage, start="2024-01-01", ptype="AUTO"):
    return (pid, cid, f"P{pid}", ptype, Decimal("100.00"), Decimal(coverage), start, "ACTIVE")


def clm(cid, pid, amount, date="2024-03-01"):
    return (cid, pid, f"P{pid}", date, None if amount is None else Decimal(amount), "FIRE", "PENDING")


def scores(spark, policies, claims, customers=None):
    customers = customers or [(c, "x", 40, None, None, None) for c in range(1, 20)]
    cl, po, cu = book(spark, policies, claims, customers)
    return {r["claim_id"]: r for r in C.score_claims(cl, po, cu).collect()}


def test_fences_are_strict(spark):
    # 1, 2, 3, 4 and 7: Q1 2, Q3 4, upper fence 7 exactly
    policies = [pol(10, 1, "1000.00")]
    on_fence = [clm(i, 10, a) for i, a in enumerate(["1.00", "2.00", "3.00", "4.00", "7.00"])]
    assert not any(r["is_outlier"] for r in scores(spark, policies, on_fence).values())
    beyond = on_fence[:4] + [clm(4, 10, "7.01")]
    got = scores(spark, policies, beyond)
    assert [got[i]["is_outlier"] for i in range(5)] == [False] * 4 + [True]
    low = [clm(i, 10, a) for i, a in enumerate(["1.00", "100.00", "101.00", "102.00", "103.00"])]
    got = scores(spark, policies, low)
    assert [got[i]["is_outlier"] for i in range(5)] == [True] + [False] * 4


def test_timing_coverage_and_history(spark):
    policies = [pol(10, 1, "100.00", start="2024-03-01"), pol(11, 2, "100.00", start=None),
                pol(12, 3, "0.00"), pol(13, 4, "100.00")]
    claims = [clm(1, 10, "80.00", "2024-02-29"),   # day -1: early, ratio 0.8 -> 40, no reason
              clm(2, 10, "81.00", "2024-03-30"),   # day 29: early, 40.5 -> reason
              clm(3, 10, "200.00", "2024-03-31"),  # day 30: not early, capped at 50
              clm(4, 11, "5.00"),                  # missing start: not early
              clm(5, 12, "5.00"), clm(6, 12, "0.00"),  # zero coverage: 50 either way
              clm(7, 13, "-10.00")]                # negative amount: negative score
    got = scores(spark, policies, claims)
    assert [got[i]["score_timing"] for i in (1, 2, 3, 4)] == [30, 30, 0, 0]
    assert [got[i]["score_coverage"] for i in (1, 2, 3, 5, 6)] == [40.0, 40.5, 50.0, 50.0, 50.0]
    assert got[7]["score_coverage"] == -5.0
    assert got[1]["anomaly_reasons"].split(", ")[:2] == ["Multiple claims history",
                                                         "Early claim after policy start"]
    # customer 1 holds three claim rows, so 10 points of history
    assert got[1]["score_history"] == 10 and got[4]["score_history"] == 0


def test_history_is_bounded(spark):
    policies = [pol(10 + c, c, "1000000.00") for c in (1, 2, 3, 4)]
    claims, cid = [], 0
    for cust, n in ((1, 1), (2, 2), (3, 5), (4, 6)):
        for _ in range(n):
            cid += 1
            claims.append(clm(cid, 10 + cust, "1.00", "2025-01-01"))
    got = scores(spark, policies, claims)
    by_customer = {r["customer_id"]: r["score_history"] for r in got.values()}
    assert by_customer == {1: 0, 2: 5, 3: 20, 4: 20}


def test_orphans_score_together(spark):
    claims = [clm(1, 999, "10.00"), clm(2, None, "10.00")]
    got = scores(spark, [pol(10, 1, "100.00")], claims)
    # zero coverage 50, the two orphans share the missing customer (history 5), two reasons
    assert got[1]["risk_score"] == 65.0 and got[2]["risk_score"] == 65.0


def test_report_order_counts_normal_as_one_reason(spark):
    policies = [pol(10, 1, "100.00", start="2020-01-01"), pol(11, 2, "100.00", start="2020-01-01")]
    claims = [clm(1, 10, "28.00"),                 # Normal, score 14
              clm(2, 11, "16.00"), clm(3, 11, "1.00")]  # history reason: 8 + 5 + 5 = 18 / 0.5 + 10
    cl, po, cu = book(spark, policies, claims, [(1, "a", 40, None, None, None),
                                                (2, "b", 40, None, None, None)])
    report = C.claim_anomaly_report(cl, po, cu).collect()
    assert [r["claim_id"] for r in report][0] == 2
    normal = [r for r in report if r["anomaly_reasons"] == "Normal"]
    assert abs(normal[0]["risk_score"] - 14.0) < 1e-9
    # Normal (14) sorts ahead of the one-reason claim scoring 10.5
    assert [r["claim_id"] for r in report] == [2, 1, 3]


def test_maximum_score_has_all_four_reasons(spark):
    policies = [pol(10, 1, "1.00", start="2024-03-01", ptype="HOME")]
    claims = [clm(100, 10, "1000.00", "2024-03-02")]
    claims += [clm(100 + i, 10, "1.00", "2024-03-02") for i in range(1, 5)]
    got = scores(spark, policies, claims)
    top = got[100]
    assert top["reason_count"] == 4 and top["risk_score"] == 120.0
    assert top["anomaly_reasons"] == ("Multiple claims history, High claim-to-coverage ratio, "
                                      "Early claim after policy start, Statistical outlier in claim amount")


def test_counts_by_policy_equal_row_counts(spark):
    # a NULL policy, an unknown policy, a policy without holder and a repeated claim row
    policies = [pol(10, 1, "100.00"), pol(11, 1, "100.00"), pol(12, None, "100.00"),
                pol(13, 2, "100.00")]
    claims = [clm(1, 10, "5.00"), clm(1, 10, "5.00"), clm(2, 11, "6.00"), clm(3, 12, "1.00"),
              clm(4, None, "2.00"), clm(5, 99, "3.00"), clm(6, 13, None)]
    cl, po, _ = book(spark, policies, claims, [])
    by_rows = {r["customer_id"]: r["customer_claims"] for r in
               C.customer_claim_counts(C.enriched_claims(cl, po, spark.createDataFrame([], CUSTOMERS)))
               .collect()}
    by_policy = {r["customer_id"]: r["customer_claims"] for r in
                 C.customer_claim_counts_by_policy(cl, po).collect()}
    assert by_policy == by_rows == {1: 3, 2: 1, None: 3}
