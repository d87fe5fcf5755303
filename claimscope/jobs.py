"""Runnable jobs: each takes a session and a book folder and returns a DataFrame.

A book folder holds one Parquet table per name (``customers.parquet``,
``policies.parquet``, ``claims.parquet``, ``fraud_detection.parquet``,
``training_rows.parquet``, ``scoring_rows.parquet``).  Jobs that also write
files (reports, typed tables, quarantines, predictions) put them under
``<spark.checkpoint.dir>/claimscope/...`` unless a path is given.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import threading
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators import profiling
from claimscope.operators.drift import distribution_drift
from claimscope.plans import actuarial, investigation
from claimscope.plans import claims as claim_plans
from claimscope.plans import classifier as clf
from claimscope.plans import customers as cust
from claimscope.plans import fraud as fr
from claimscope.plans import quality as qa
from claimscope.plans import reports as rep
from claimscope.plans import reviews
from claimscope.session import checkpointed, task_count, work_path
from claimscope.sources import sinks
from claimscope.sources.schemas import SCORING_ROWS, TRAINING_ROWS
from claimscope.sources.tables import (
    DATES,
    Book,
    import_table,
    read_table,
    typed_claims,
    typed_classifier_rows,
    typed_customers,
    typed_fraud_checks,
    typed_policies,
)

AS_OF = _dt.date(2025, 8, 11)
YEAR = 2024


def _book(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> Book:
    return Book(spark, data_dir, fmt)


def _out(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Output folder for one job and one input book."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, "out", tag, *parts)


# ---------------------------------------------------------------- loading

def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed customers (real registration dates), also written as a Parquet table."""
    df = typed_customers(_book(spark, data_dir).customers)
    path = _out(spark, data_dir, "typed", "customers")
    sinks.write_table(df, path)
    return spark.read.parquet(path)


def load_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed policies (real start dates), also written as a Parquet table."""
    df = typed_policies(_book(spark, data_dir).policies)
    path = _out(spark, data_dir, "typed", "policies")
    sinks.write_table(df, path)
    return spark.read.parquet(path)


def load_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed claims, redelivered rows kept, also written as a Parquet table."""
    df = typed_claims(_book(spark, data_dir).claims)
    path = _out(spark, data_dir, "typed", "claims")
    sinks.write_table(df, path)
    return spark.read.parquet(path)


def load_fraud_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fraud checks (real dates, NaN scores as NULL), also written as Parquet."""
    df = typed_fraud_checks(_book(spark, data_dir).fraud_detection)
    path = _out(spark, data_dir, "typed", "fraud_detection")
    sinks.write_table(df, path)
    return spark.read.parquet(path)


def import_csv_book(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Import a book of headed CSV files as typed tables and report what each column held.

    The tables go to ``out`` as Parquet; every report runs on that folder.
    """
    target = out or _out(spark, data_dir, "imported")
    reports = [import_table(spark, f"{data_dir.rstrip('/')}/{name}.csv", name, f"{target}/{name}.parquet") for name in DATES]
    return reduce(DataFrame.unionByName, reports)


def load_classifier_rows(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                         table: str = "training_rows") -> DataFrame:
    """Typed case rows with strictly parsed dates; an unparsable date fails the job.

    In delimited files only an empty unquoted field is missing: ``NA`` is no date.
    """
    df = typed_classifier_rows(Book(spark, data_dir, fmt, missing=("",)).raw(table))
    path = _out(spark, data_dir, "typed", table)
    sinks.write_table(df, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- SQL-style reports

def frequent_claimants(spark: SparkSession, data_dir: str, year: int = YEAR,
                       fmt: str = "parquet") -> DataFrame:
    """Customers with more than two claims dated in one year, largest total first."""
    b = _book(spark, data_dir, fmt)
    return rep.frequent_claimants(b.claims, b.policies, b.customers, year=year)


def premium_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean premium and distinct customers per age band and policy type."""
    b = _book(spark, data_dir)
    return rep.premium_by_demographics(b.policies, b.customers)


def approx_premium_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium demographics with a sketch-based distinct customer count."""
    b = _book(spark, data_dir)
    return rep.approx_premium_by_demographics(b.policies, b.customers)


def customer_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per age band."""
    return rep.customer_age_bands(_book(spark, data_dir).customers)


def claim_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim rows, totals, means and denied/approved shares per claim type."""
    return rep.claim_type_summary(_book(spark, data_dir).claims)


def loss_ratio_by_policy_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active premium, claim totals and loss ratio per policy type and start year."""
    b = _book(spark, data_dir)
    return rep.loss_ratio_by_policy_type(b.claims, b.policies)


def premium_retention_by_start_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies, premium and share of the cohort per start year and status."""
    return rep.premium_retention_by_start_year(_book(spark, data_dir).policies)


# ---------------------------------------------------------------- fraud

def _fraud_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _book(spark, data_dir)
    return fr.fraudulent_claims(b.fraud_detection, b.claims, b.policies)


def fraudulent_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed fraud checks joined to their claims and policies."""
    return _fraud_rows(spark, data_dir)


def detection_method_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud count, mean amount and share per detection method.

    The share's denominator is a scalar subquery over the same fraud rows,
    so the rows are checkpointed once rather than joined twice.
    """
    return fr.detection_method_stats(checkpointed(_fraud_rows(spark, data_dir)))


def top_detection_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection methods tied at the highest share of fraud.

    The fraud rows are checkpointed once for the share and the top share.
    """
    return fr.top_detection_methods(fr.detection_method_stats(checkpointed(_fraud_rows(spark, data_dir))))


def most_fraud_prone_policy_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy type with most fraud rows."""
    return fr.most_fraud_prone_policy_type(_fraud_rows(spark, data_dir))


def repeat_fraud_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with two or more fraud rows."""
    return fr.repeat_fraud_customers(_fraud_rows(spark, data_dir))


def monthly_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rows per detection month of 2024."""
    return fr.monthly_fraud_trend(_fraud_rows(spark, data_dir), YEAR)


def fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top detection methods with the book's fraud summaries on every row.

    The fraud rows (confirmed checks joined to claims and policies) are
    checkpointed once, so the six aggregations over them read that small
    table instead of each scanning and joining the claims again.
    """
    return fr.fraud_summary_from_rows(checkpointed(_fraud_rows(spark, data_dir)), YEAR)


def fraud_checks_per_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims checked more than once."""
    return fr.fraud_checks_per_claim(_book(spark, data_dir).fraud_detection)


def orphan_fraud_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud checks naming no claim."""
    b = _book(spark, data_dir)
    return fr.orphan_fraud_checks(b.fraud_detection, b.claims)


def approx_fraud_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fraud amount quartiles per detection method."""
    return fr.approx_fraud_amount_quartiles(_fraud_rows(spark, data_dir))


def fraud_check_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median days from claim to confirmed detection, and backdated share, per method."""
    b = _book(spark, data_dir)
    return fr.fraud_check_latency(b.fraud_detection, b.claims, b.policies)


# ---------------------------------------------------------------- claim scoring

def enriched_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claim row with policy and customer attached, gaps filled, dates parsed."""
    b = _book(spark, data_dir)
    return claim_plans.enriched_claims(b.claims, b.policies, b.customers)


def _joined_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims with their policy: scores need no customer column."""
    b = _book(spark, data_dir)
    return claim_plans.claims_with_policy(b.claims, b.policies)


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and outlier fences of claim amounts per policy type."""
    return claim_plans.saved_fences(checkpointed(_joined_claims(spark, data_dir)))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim rows flagged outside their policy type's fences."""
    joined = checkpointed(_joined_claims(spark, data_dir))
    return claim_plans.flag_outliers(joined, claim_plans.saved_fences(joined)).select(
        "claim_id", "policy_type", "claim_amount", "is_outlier")


def approx_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier flags from sketch quartiles, one aggregation pass."""
    joined = checkpointed(_joined_claims(spark, data_dir))
    return claim_plans.flag_outliers(joined, claim_plans.saved_fences(joined, exact=False)).select(
        "claim_id", "policy_type", "is_outlier")


def coverage_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim amount against coverage, capped at 50."""
    return claim_plans.coverage_columns(_joined_claims(spark, data_dir)).select(
        "claim_id", "coverage_ratio", "score_coverage")


def early_claim_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """30 points for claims within 30 days of the policy start."""
    return claim_plans.timing_columns(_joined_claims(spark, data_dir)).select(
        "claim_id", "days_since_start", "score_timing")


def claim_history_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """5 points per further claim row of the same customer, at most 20."""
    b = _book(spark, data_dir)
    counts = claim_plans.customer_claim_counts_by_policy(b.claims, b.policies)
    return claim_plans.history_columns(_joined_claims(spark, data_dir), counts=counts).select(
        "claim_id", "customer_id", F.col("customer_claims").cast("long"), "score_history")


def _scored(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Every claim row with its scores."""
    b = _book(spark, data_dir, fmt)
    return claim_plans.score_claims(b.claims, b.policies)


def anomaly_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly reasons per claim row, in fixed order, or Normal."""
    return _scored(spark, data_dir).select("claim_id", "anomaly_reasons", "reason_count")


def claim_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk components and total per claim row."""
    return _scored(spark, data_dir).select("claim_id", "score_coverage", "score_timing",
                                           "score_history", "risk_score")


def claim_anomaly_report(spark: SparkSession, data_dir: str, out: str | None = None,
                         fmt: str = "parquet") -> DataFrame:
    """The scored claim report: written as headed CSV, top five shown, rows returned.

    The sorted report is checkpointed once into the shared folder, so the CSV
    sink, the preview and the caller all read the same computed rows.
    """
    report = checkpointed(claim_plans.ordered_report(_scored(spark, data_dir, fmt)))
    sinks.write_csv_report(report, out or _out(spark, data_dir, "claim_anomaly_report"))
    report.show(5, truncate=False)
    return report


def top_anomalous_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five claims of the anomaly report order."""
    return claim_plans.top_anomalous_claims(_scored(spark, data_dir))


# ---------------------------------------------------------------- customers

def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer x policy x claim x check rows, keeping childless customers and policies."""
    b = _book(spark, data_dir)
    return cust.customer_master(b.customers, b.policies, b.claims, b.fraud_detection)


def _features(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF,
              fmt: str = "parquet") -> DataFrame:
    b = _book(spark, data_dir, fmt)
    return cust.customer_features(b.customers, b.policies, b.claims, b.fraud_detection, as_of)


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer claim, fraud, tenure and premium features as of 2025-08-11."""
    return _features(spark, data_dir)


def active_premium_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium over each customer's active policies."""
    return cust.active_premium_by_customer(_book(spark, data_dir).policies)


def ltv_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value and loss ratio per customer."""
    return cust.value_columns(_features(spark, data_dir)).select(
        "customer_id", "lifetime_value", "loss_ratio")


def claim_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per year of tenure per customer."""
    return cust.value_columns(_features(spark, data_dir)).select(
        "customer_id", "claim_frequency_per_year")


def _valued(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF,
            fmt: str = "parquet") -> DataFrame:
    """Customer features with value columns, checkpointed.

    The risk score scales by whole-book extremes (a scalar subquery), which
    would otherwise compute the features from claims and checks a second time.
    """
    return checkpointed(cust.value_columns(_features(spark, data_dir, as_of, fmt)))


def customer_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted min-max scaled customer risk, 0 to 100."""
    return cust.risk_columns(_valued(spark, data_dir)).select("customer_id", "risk_score")


def _segmented(spark: SparkSession, data_dir: str, low: float = 40.0, high: float = 60.0):
    return cust.segment_valued(_valued(spark, data_dir), low, high)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment per customer at the default cut-offs of 40 and 60."""
    return _segmented(spark, data_dir).select("customer_id", "lifetime_value", "risk_score",
                                              "segment")


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per segment, largest first."""
    return cust.segment_counts(_segmented(spark, data_dir))


def top_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three riskiest customers."""
    return cust.top_risk_customers(_segmented(spark, data_dir))


def customer_segmentation_report(spark: SparkSession, data_dir: str, out: str | None = None,
                                 as_of: _dt.date = AS_OF, fmt: str = "parquet") -> DataFrame:
    """The customer report: written as headed CSV with a segment summary and top three.

    Tenure counts up to ``as_of``.

    The customer features are checkpointed before scoring and the report once
    after; the CSV, the summary, the top three and the returned rows all read
    those computed rows.
    """
    report = checkpointed(cust.segmentation_report(cust.segment_valued(_valued(spark, data_dir, as_of, fmt))))
    base = out or _out(spark, data_dir, "customer_segmentation_report")
    sinks.write_csv_report(report, base)
    sinks.write_csv_report(cust.segment_counts(report), base + "_segments")
    sinks.write_csv_report(cust.top_risk_customers(report), base + "_top_risk")
    return report


# ---------------------------------------------------------------- reviews

def fraud_rate_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed fraud rows against claim rows per customer city."""
    b = _book(spark, data_dir)
    return reviews.fraud_rate_by_city(b.customers, b.policies, b.claims, b.fraud_detection)


def detection_confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of checks confirmed as fraud per detection method and confidence tenth."""
    return reviews.detection_confidence_calibration(_book(spark, data_dir).fraud_detection)


def anomaly_reason_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims, checks and frauds behind each anomaly reason."""
    b = _book(spark, data_dir)
    return reviews.anomaly_reason_backtest(_scored(spark, data_dir), b.fraud_detection, task_count(b.claims))


def high_risk_customer_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every policy and claim of the three riskiest customers."""
    b = _book(spark, data_dir)
    ids = [r.customer_id for r in top_risk_customers(spark, data_dir).collect()]
    top = spark.createDataFrame([(c, i + 1) for i, c in enumerate(ids)], "customer_id long, risk_rank int")
    # scores compare a claim with the whole book, but only the claims of these customers are scored
    scored = _scored(spark, data_dir).where(F.col("customer_id").isin(ids))
    return reviews.high_risk_customer_review(top, b.policies, scored, b.claims, b.fraud_detection)


def customer_segment_moves(spark: SparkSession, data_dir: str, earlier: _dt.date = _dt.date(2023, 12, 31),
                           later: _dt.date = _dt.date(2024, 12, 31)) -> DataFrame:
    """Customers whose segment differs between the book of one date and that of another."""
    b, segmented, insured = _book(spark, data_dir), [], None
    tasks = task_count(b.claims)
    for date in (earlier, later):
        policies, claims, fraud = reviews.book_as_of(b.policies, b.claims, b.fraud_detection, date)
        insured = policies if insured is None else insured
        features = cust.customer_features(b.customers, policies, claims, fraud, date, tasks)
        segmented.append(cust.segment_valued(checkpointed(cust.value_columns(features))))
    return reviews.segment_moves(*segmented, insured)


def claims_reserve_estimate(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Claims still to come per start year of the policies, valued at the end of ``year``."""
    b = _book(spark, data_dir)
    return reviews.claims_reserve_estimate(b.policies, b.claims, year)


# ---------------------------------------------------------------- investigation

def claim_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each claim is fraud, learned from the checked claims of other folds."""
    b = _book(spark, data_dir)
    return investigation.claim_fraud_scores(b.claims, b.policies, b.customers, b.fraud_detection)


def claim_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more claims of a customer with gaps of at most 30 days."""
    b = _book(spark, data_dir)
    return investigation.claim_bursts(b.claims, b.policies, b.fraud_detection)


def likely_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of one age and city whose names differ by a typing error at most."""
    return investigation.likely_duplicate_customers(_book(spark, data_dir).customers)


# ---------------------------------------------------------------- actuarial

def time_to_first_claim(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Share of policies still without a claim, by policy type and days since their start."""
    b = _book(spark, data_dir)
    return actuarial.time_to_first_claim(b.policies, b.claims, as_of)


def expected_claim_frequency(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Claims of each policy against those expected of its type, age group and start year."""
    b = _book(spark, data_dir)
    return actuarial.expected_claim_frequency(b.policies, b.customers, b.claims, as_of)


def stabilised_loss_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss ratio per city and policy type, drawn towards the book's where a group is small."""
    b = _book(spark, data_dir)
    return actuarial.stabilised_loss_ratios(b.customers, b.policies, b.claims)


def claims_reserve_range(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """The claims reserve per start year and in all, with its 5th and 95th percentile by chance."""
    b = _book(spark, data_dir)
    return actuarial.claims_reserve_range(b.policies, b.claims, year)


# ---------------------------------------------------------------- data quality

def repaired_claims(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Claims without a policy given back to the one whose number they carry; also written as a claims table."""
    b = _book(spark, data_dir)
    repaired = checkpointed(qa.repaired_claims(b.claims, b.policies))
    sinks.write_table(repaired.select(*b.claims.columns), out or _out(spark, data_dir, "repaired", "claims.parquet"))
    return repaired.select("claim_id", "stored_policy_id", "policy_id", "outcome")


def scoring_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of the scoring rows has moved from the training rows."""
    b = _book(spark, data_dir)
    drift = distribution_drift(b.stored("training_rows"), b.stored("scoring_rows"), dates=("F15", "F16"), but=(clf.ID,))
    return drift.withColumnsRenamed({"missing_first": "missing_training", "missing_second": "missing_scoring"})


def claim_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim rows per status text."""
    return qa.claim_status_counts(_book(spark, data_dir).claims)


def distinct_policy_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored policy type values."""
    return qa.distinct_policy_types(_book(spark, data_dir).policies)


def orphan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims with a missing or unknown policy."""
    b = _book(spark, data_dir)
    return qa.orphan_claims(b.claims, b.policies)


def orphan_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies with a missing or unknown holder."""
    b = _book(spark, data_dir)
    return qa.orphan_policies(b.policies, b.customers)


def redelivered_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim ids delivered more than once."""
    return qa.redelivered_claims(_book(spark, data_dir).claims)


def policy_number_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims whose policy number copy disagrees with the policy."""
    b = _book(spark, data_dir)
    return qa.policy_number_mismatches(b.claims, b.policies)


def date_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and invalid date text per table, bad rows quarantined."""
    b = _book(spark, data_dir)
    tables = {name: b.raw(name) for name, _ in qa.DATE_COLUMNS}
    return qa.date_quality_report(tables, _out(spark, data_dir, "quarantine"))


# ---------------------------------------------------------------- profiling

def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book(spark, data_dir).training_rows


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the training table."""
    return profiling.table_shape(_book(spark, data_dir).stored("training_rows"))


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name and type of each training column."""
    return profiling.column_types(_book(spark, data_dir).stored("training_rows"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per training column."""
    return profiling.null_counts(_book(spark, data_dir).stored("training_rows"))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric training column."""
    return profiling.summary_stats(_book(spark, data_dir).stored("training_rows"))


def _corr_input(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    rows = clf.date_features(_training(spark, data_dir))
    return rows, profiling.numeric_columns(rows, exclude=(clf.ID,))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlation of the numeric training features, derived ones included."""
    rows, cols = _corr_input(spark, data_dir)
    return profiling.correlation_matrix(rows, cols)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by correlation with the label."""
    rows, cols = _corr_input(spark, data_dir)
    return profiling.target_correlation(rows, clf.LABEL, cols)


def select_by_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features whose absolute label correlation exceeds 0.02."""
    rows, cols = _corr_input(spark, data_dir)
    return profiling.select_by_correlation(profiling.target_correlation(rows, clf.LABEL, cols))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five training rows by Index."""
    return profiling.preview_rows(_training(spark, data_dir), clf.ID, 5)


# ---------------------------------------------------------------- classifier

def classifier_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index, the six model features and the label."""
    return clf.feature_table(_training(spark, data_dir))


def classifier_date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived date features per training row."""
    return clf.date_features(_training(spark, data_dir)).select(clf.ID, *clf.DATE_FEATURES)


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.split_rows(_training(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split per class."""
    return _split(spark, data_dir).select(clf.ID, clf.LABEL, "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three stratified folds of the fit rows."""
    return (_split(spark, data_dir).where(F.col("split") == "train")
            .select(clf.ID, clf.LABEL, "fold"))


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class weight of the fit rows."""
    return clf.class_weight(_split(spark, data_dir).where(F.col("split") == "train"))


def _weighted_fit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit rows with weights, checkpointed: every fit of the search re-reads them."""
    fit = _split(spark, data_dir).where(F.col("split") == "train")
    return checkpointed(clf.with_weights(fit))


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weighted boosted-tree fit at the default setting; probability per fit row."""
    fit = _weighted_fit_rows(spark, data_dir)
    model = clf.fit_boosted_trees(fit, clf.DEFAULT_SETTING)
    return clf.positive_probability(model, fit).select(clf.ID, "probability", "prediction")


_TUNED: dict = {}
_TUNED_LOCK = threading.Lock()
_RECIPE = f"{clf.GRID}|{clf.MISSING_VALUE}|{clf.SEED}"


def tuned_for(spark: SparkSession, weighted_fit_rows: DataFrame) -> clf.TuningResult:
    """The grid search over weighted fit rows, run once per distinct content.

    The refitted model and the search results are saved in the shared folder
    under a fingerprint of the rows' content and the search recipe, so every
    job that fits the same rows, whichever file or format they were read
    from, reuses one search.
    """
    key = hashlib.sha1(f"{profiling.rows_fingerprint(weighted_fit_rows)}|{_RECIPE}"
                       .encode()).hexdigest()[:16]
    with _TUNED_LOCK:
        if key not in _TUNED:
            base = work_path(spark, "models", key)
            try:
                found = spark.read.parquet(base + "/search").orderBy("i").collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                found = None
            if found:
                _TUNED[key] = clf.TuningResult(clf.grid_settings(), [r["mean_auc"] for r in found],
                                               int(found[0]["best"]), PipelineModel.load(base + "/model"))
            else:
                result = _TUNED[key] = clf.tune(weighted_fit_rows)
                result.model.write().overwrite().save(base + "/model")
                # written last: where it exists, the model is complete
                spark.createDataFrame(
                    [(i, a, result.best_index) for i, a in enumerate(result.mean_auc)],
                    "i int, mean_auc double, best int").write.mode("overwrite").parquet(base + "/search")
        return _TUNED[key]


def tuned_model(spark: SparkSession, data_dir: str) -> clf.TuningResult:
    """The grid-searched model for a book, tuned once and kept for scoring."""
    return tuned_for(spark, _weighted_fit_rows(spark, data_dir))


def _model(spark: SparkSession, data_dir: str, tuned: bool) -> PipelineModel:
    if tuned:
        return tuned_model(spark, data_dir).model
    return clf.fit_boosted_trees(_weighted_fit_rows(spark, data_dir), clf.DEFAULT_SETTING)


def classifier_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best grid setting and its three-fold mean ROC AUC."""
    return clf.best_setting_row(spark, tuned_model(spark, data_dir))


def classifier_cv_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean three-fold ROC AUC of each of the 48 settings."""
    return clf.cv_results(spark, tuned_model(spark, data_dir))


def boosted_tree_validation_metrics(spark: SparkSession, data_dir: str, tuned: bool = False) -> DataFrame:
    """Precision, recall, F1, support, accuracy and exact AUC on the validation rows.

    The model has the default setting; with ``tuned``, the best of the grid search.
    """
    model = _model(spark, data_dir, tuned)
    val = _split(spark, data_dir).where(F.col("split") == "validation")
    scored = checkpointed(clf.positive_probability(model, val))
    return clf.validation_metrics(scored, clf.roc_auc(scored))


def boosted_tree_training_predictions(spark: SparkSession, data_dir: str, out: str | None = None,
                                      tuned: bool = False) -> DataFrame:
    """Class of every training row, written as headerless tab-separated text; default setting unless ``tuned``."""
    preds = clf.predictions(_model(spark, data_dir, tuned), _training(spark, data_dir))
    sinks.write_tsv_predictions(preds, out or _out(spark, data_dir, "training_predictions"))
    return preds


def boosted_tree_scoring_predictions(spark: SparkSession, data_dir: str, out: str | None = None,
                                     tuned: bool = False) -> DataFrame:
    """Class of every scoring row, written as headerless tab-separated text; default setting unless ``tuned``."""
    preds = clf.predictions(_model(spark, data_dir, tuned), _book(spark, data_dir).scoring_rows)
    sinks.write_tsv_predictions(preds, out or _out(spark, data_dir, "scoring_predictions"))
    return preds


def classifier_run(spark: SparkSession, train_path: str, score_path: str, out_dir: str,
                   fmt: str = "tsv", tuned: bool = False) -> DataFrame:
    """The whole classifier run over two case files.

    Reads the training and scoring files (tab-separated with headers by
    default; dates parsed strictly), splits, fits, evaluates on the validation
    rows, writes both prediction files and returns the validation metrics.  The
    model has the default setting.  With ``tuned``, the grid search picks one
    (reusing a saved search of the same fit rows, see ``tuned_for``), and the
    chosen setting is written too.
    """
    train = checkpointed(typed_classifier_rows(read_table(spark, train_path, TRAINING_ROWS, fmt)))
    score = typed_classifier_rows(read_table(spark, score_path, SCORING_ROWS, fmt))
    split = clf.split_rows(train)
    fit = checkpointed(clf.with_weights(split.where(F.col("split") == "train")))
    if tuned:
        result = tuned_for(spark, fit)
        sinks.write_csv_report(clf.best_setting_row(spark, result), f"{out_dir}/best_setting")
        model = result.model
    else:
        model = clf.fit_boosted_trees(fit, clf.DEFAULT_SETTING)
    scored = checkpointed(clf.positive_probability(model, split.where(F.col("split") == "validation")))
    metrics = clf.validation_metrics(scored, clf.roc_auc(scored))
    sinks.write_tsv_predictions(clf.predictions(model, train), f"{out_dir}/training_predictions")
    sinks.write_tsv_predictions(clf.predictions(model, score), f"{out_dir}/scoring_predictions")
    return metrics
