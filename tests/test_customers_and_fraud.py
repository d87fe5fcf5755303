import datetime as dt
from decimal import Decimal

from claimscope.plans import customers as cust
from claimscope.plans import fraud as fr
from claimscope.sources.schemas import CLAIMS, CUSTOMERS, FRAUD_DETECTION, POLICIES


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_repeated_checks_multiply_claim_amount_and_fraud_rows(spark):
    customers = frame(spark, [(1, "a", 40, None, None, None), (2, "no policy", 30, None, None, None)],
                      CUSTOMERS)
    policies = frame(spark, [(10, 1, "P10", "AUTO", Decimal("500.00"), Decimal("1000.00"),
                              "2025-08-11", "ACTIVE")], POLICIES)
    claims = frame(spark, [(100, 10, "P10", "2025-01-01", Decimal("100.00"), "FIRE", "DENIED")], CLAIMS)
    checks = frame(spark, [(1, 100, True, "ML_MODEL", "2025-02-01", 0.9),
                           (2, 100, True, "", "2025-02-02", None)], FRAUD_DETECTION)
    got = {r["customer_id"]: r for r in
           cust.customer_features(customers, policies, claims, checks, dt.date(2025, 8, 11)).collect()}
    assert got[1]["total_claims"] == 1
    assert got[1]["total_claim_amount"] == Decimal("200.00")
    assert got[1]["fraud_claims"] == 2
    # the policy starts on the as-of day: tenure 0, so frequency 0
    assert got[1]["policy_tenure_days"] == 0
    assert got[2]["total_claim_amount"] == Decimal("0.00") and got[2]["first_policy_start"] is None
    valued = {r["customer_id"]: r for r in cust.value_columns(
        cust.customer_features(customers, policies, claims, checks)).collect()}
    assert valued[1]["claim_frequency_per_year"] == 0.0 and valued[2]["claim_frequency_per_year"] == 0.0
    master = cust.customer_master(customers, policies, claims, checks).collect()
    assert len(master) == 3 and sum(r["customer_id"] == 2 for r in master) == 1


def test_segment_boundaries(spark):
    rows = [(1, Decimal("0.00"), 40.0), (2, Decimal("0.00"), 60.0), (3, Decimal("0.00"), 61.0),
            (4, Decimal("-1.00"), 60.0), (5, Decimal("-1.00"), 61.0)]
    df = spark.createDataFrame(rows, "customer_id long, lifetime_value decimal(38,2), risk_score double")
    got = [r["segment"] for r in cust.segment_column(df).orderBy("customer_id").collect()]
    assert got == ["Premium Partner", "Growth Prospect", "Watch List", "Watch List", "Risk Management"]


def test_constant_measure_scales_to_zero(spark):
    rows = [(1, 0.5, 0, 1.0), (2, 1.5, 0, 3.0)]
    df = spark.createDataFrame(rows, "customer_id long, loss_ratio double, fraud_claims long, "
                                     "claim_frequency_per_year double")
    got = [r["risk_score"] for r in cust.risk_columns(df).orderBy("customer_id").collect()]
    assert got == [0.0, 70.0]


def fraud_book(spark, checks):
    claims = frame(spark, [(c, 10 + c % 3, "P", "2024-01-01", Decimal(f"{c}.00"), "FIRE", "PENDING")
                           for c in range(1, 13)], CLAIMS)
    policies = frame(spark, [(10 + k, cid, "P", t, Decimal("1.00"), Decimal("1.00"), "2020-01-01", "ACTIVE")
                             for k, cid, t in ((0, 10, "HOME"), (1, 9, "AUTO"), (2, 2, "AUTO"))], POLICIES)
    return frame(spark, checks, FRAUD_DETECTION), claims, policies


def test_fraud_summary_ties_ids_and_trend(spark):
    # two methods tie at two rows each; customers 9, 10 and 2 each have two fraud rows
    checks = [(1, 1, True, "ML_MODEL", "2024-08-05", 0.9), (2, 4, True, "ML_MODEL", "2024-08-06", 0.9),
              (3, 3, True, None, "2024-02-01", 0.9), (4, 6, True, "", "2023-02-01", 0.9),
              (5, 2, True, " ml_model", "junk", 0.9), (6, 5, True, " ml_model", "2024-12-31", 0.9),
              (7, 7, False, "ML_MODEL", "2024-08-05", 0.1), (8, 99, True, "ML_MODEL", "2024-08-05", 0.9)]
    rows = fr.fraud_summary(*fraud_book(spark, checks)).collect()
    assert [r["detection_method"] for r in rows] == [" ml_model", "AUTOMATED_SYSTEM", "ML_MODEL"]
    assert all(r["fraud_catch_rate"] == Decimal("33.33") for r in rows)
    assert rows[0]["high_risk_customers"] == "2,9,10"
    assert rows[0]["most_fraud_prone_policy_type"] == "AUTO"
    trend = dict(p.split(":") for p in rows[0]["monthly_fraud_trend_2024"].split(";"))
    assert len(trend) == 12 and trend["2024-08"] == "2" and trend["2024-02"] == "1"
    assert trend["2024-12"] == "1" and sum(map(int, trend.values())) == 4


def test_fraud_summary_without_fraud_or_repeaters(spark):
    no_fraud = [(1, 1, False, "ML_MODEL", "2024-01-01", 0.1)]
    assert fr.fraud_summary(*fraud_book(spark, no_fraud)).count() == 0
    single = [(1, 1, True, "ML_MODEL", "2024-01-01", 0.9)]
    rows = fr.fraud_summary(*fraud_book(spark, single)).collect()
    assert len(rows) == 1 and rows[0]["high_risk_customers"] is None
    assert rows[0]["fraud_catch_rate"] == Decimal("100.00")
