import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimscope import jobs
from claimscope.session import checkpointed
from claimscope.sources import sinks
from claimscope.sources.schemas import CLAIMS, POLICIES
from claimscope.sources.tables import MISSING_TEXTS, Book, read_table, typed_claims
from claimscope.streaming import incremental
from claimscope.streaming import jobs as stream_jobs
from book_testing import assert_same_rows, book_dir


@pytest.fixture(params=["folder", "file"])
def growing_book(request, spark, tmp_path):
    """A book that holds half of its claims and fraud checks, and a step that delivers the rest."""
    source, folder = Book(spark, book_dir("sf0.001")), str(tmp_path / request.param)
    for name in ("customers", "policies"):
        source.raw(name).write.parquet(f"{folder}/{name}.parquet")
    halves = {name: [source.raw(name).where(F.pmod("claim_id", F.lit(2)) == half) for half in (0, 1)]
              for name in ("claims", "fraud_detection")}
    for name, (first, _) in halves.items():
        if request.param == "folder":
            first.write.parquet(f"{folder}/{name}.parquet")
        else:
            part = tmp_path / f"part-{name}"
            source.raw(name).coalesce(1).write.parquet(str(part))
            os.rename(next(part.glob("*.parquet")), f"{folder}/{name}.parquet")

    def deliver():
        if request.param == "folder":
            for name, (_, second) in halves.items():
                second.write.mode("append").parquet(f"{folder}/{name}.parquet")

    return folder, deliver


@pytest.mark.parametrize("name", ["fraud_trend", "frequent_claimants", "claim_anomaly", "claim_intake"])
def test_streams_equal_batch_jobs_and_read_only_what_is_new(spark, growing_book, name):
    folder, deliver = growing_book
    streamed, batch, table = {
        "fraud_trend": (stream_jobs.fraud_trend_stream, jobs.monthly_fraud_trend, "fraud_detection"),
        "frequent_claimants": (stream_jobs.frequent_claimants_stream, jobs.frequent_claimants, "claims"),
        "claim_anomaly": (stream_jobs.claim_anomaly_stream, jobs.claim_anomaly_report, "claims"),
        "claim_intake": (stream_jobs.claim_intake_upsert, lambda s, f: typed_claims(Book(s, f).claims).distinct(), "claims"),
    }[name]
    base = stream_jobs._base(spark, f"{folder}/{table}.parquet", name)
    for delivery in (1, 2):
        result = streamed(spark, folder)
        expected = batch(spark, folder)
        assert_same_rows(result.select(*expected.columns).collect(), expected.collect(), ordered=name != "claim_intake")
        if name in ("claim_anomaly", "claim_intake"):
            sizes = [r["count"] for r in spark.read.parquet(f"{base}/batches").groupBy("batch").count().collect()]
            assert sum(sizes) == Book(spark, folder).claims.count()
        deliver()


def _dated_claims(spark, folder):
    """Each claim row with a real date and a known policy, as (claim, customer, type, date, amount)."""
    book = Book(spark, folder)
    held = {r.policy_id: r for r in book.policies.collect()}
    rows = [(r, held[r.policy_id]) for r in typed_claims(book.claims).collect() if r.claim_date and r.policy_id in held]
    return [(c.claim_id, p.customer_id, p.policy_type, c.claim_date, c.claim_amount) for c, p in rows]


def test_burst_alerts_follow_late_claims(spark, growing_book):
    folder, deliver = growing_book
    for _ in range(2):
        got = {r.claim_id: tuple(r) for r in stream_jobs.claim_burst_alerts(spark, folder).collect()}
        claims = sorted({c for c in _dated_claims(spark, folder) if c[1] is not None}, key=str)
        expected = {}
        for claim, customer, _, date, _ in claims:
            near = [c for c in claims if c[1] == customer and 0 <= (date - c[3]).days < 30]
            if len(near) >= 3:
                amounts = [c[4] for c in near if c[4] is not None]
                expected[claim] = (customer, claim, date, len(near), sum(amounts) if amounts else None)
        assert got == expected and got
        deliver()


def test_first_claims_are_not_looked_up_and_later_copies_count_once(spark, tmp_path, monkeypatch):
    folder, looked_up = str(tmp_path), []
    monkeypatch.setattr(incremental, "checkpointed", lambda frame: looked_up.append(
        "LeftSemi" in frame._jdf.queryExecution().optimizedPlan().toString()) or checkpointed(frame))
    policies = [(policy, customer, *[None] * 6) for policy, customer in ((1, 7), (2, 7), (3, None))]
    spark.createDataFrame(policies, POLICIES).write.parquet(f"{folder}/policies.parquet")

    def alerts(*claims):
        rows = [(claim, policy, None, day, Decimal(5) if claim != 2 else None, None, "PENDING") for claim, policy, day in claims]
        spark.createDataFrame(rows, CLAIMS).coalesce(1).write.mode("append").parquet(f"{folder}/claims.parquet")
        return {(r.claim_id, r.recent_claims, r.recent_amount) for r in stream_jobs.claim_burst_alerts(spark, folder).collect()}

    first = [(1, 1, "2024-01-01"), (1, 1, "2024-01-01"), (2, 2, "2024-01-20"), (8, 3, "2024-01-20"), (9, None, "2024-01-20"), (10, 1, None)]
    assert alerts(*first) == set() and not any(looked_up)
    assert alerts(first[0], (3, 1, "2024-01-30"), (4, 1, "2024-02-19")) == {(3, 3, Decimal(10))} and any(looked_up)
    assert alerts((5, 2, "2024-01-30")) == {(3, 4, Decimal(15)), (5, 4, Decimal(15)), (4, 3, Decimal(15))}


def test_size_trend_has_quartiles_of_the_last_twelve_months(spark, growing_book):
    folder, deliver = growing_book
    for _ in range(2):
        rows = stream_jobs.claim_size_trend(spark, folder).collect()
        claims = [(c[2], 12 * c[3].year + c[3].month - 1, float(c[4])) for c in _dated_claims(spark, folder) if c[4] is not None]
        assert {(r.policy_type, r.month_year) for r in rows} == {(t, f"{m // 12:04d}-{m % 12 + 1:02d}") for t, m, _ in claims}
        for r in rows:
            month = 12 * int(r.month_year[:4]) + int(r.month_year[5:]) - 1
            window = sorted(a for t, m, a in claims if t == r.policy_type and 0 <= month - m < 12)
            assert r.claims == len(window) and r.q1 <= r.median <= r.q3
            for share, value in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
                first, last = window.index(value) + 1, len(window) - window[::-1].index(value)
                slack = 0.01 * len(window) + 1
                assert first - slack <= share * len(window) <= last + slack
        deliver()


def test_streams_take_files_dated_long_before_the_newest(spark, tmp_path):
    source, folder = Book(spark, book_dir("sf0.001")), str(tmp_path)
    for name in ("customers", "policies"):
        source.raw(name).write.parquet(f"{folder}/{name}.parquet")
    source.claims.where("claim_id % 2 = 0").write.parquet(f"{folder}/claims.parquet")
    stream_jobs.claim_intake_upsert(spark, folder)
    before = set((tmp_path / "claims.parquet").glob("*.parquet"))
    source.claims.where("claim_id % 2 = 1").write.mode("append").parquet(f"{folder}/claims.parquet")
    for late in set((tmp_path / "claims.parquet").glob("*.parquet")) - before:
        os.utime(late, (late.stat().st_mtime - 40 * 86400,) * 2)
    assert stream_jobs.claim_intake_upsert(spark, folder).count() == source.claims.select("claim_id").distinct().count()


def test_csv_report_round_trip_keeps_quotes_nulls_and_types(spark):
    # invented rows with awkward text for the round trip
    rows = [(1, 'He said "hi", then left', True, None, Decimal("-1.50")),
            (2, None, False, 2.5, Decimal("0.00")), (3, "a,b;c", None, -0.0, None)]
    schema = "id long, text string, flag boolean, score double, amount decimal(18,2)"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "report")
    sinks.write_csv_report(df, path)
    back = spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)
    assert_same_rows(back.collect(), df.collect())


def test_tsv_reader_and_missing_source(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tsv-"), "claims.tsv")
    src = Book(spark, book_dir("sf0.001")).claims
    src.write.option("header", True).option("sep", "\t").csv(path)
    back = read_table(spark, path, CLAIMS, "tsv")
    # bare texts such as N/A read back as missing; empty text is written in quotes and stays
    expected = src.select(*[F.when(~F.col(c).isin(*MISSING_TEXTS[1:]), F.col(c)).alias(c) if t == "string" else F.col(c)
                            for c, t in src.dtypes])
    assert_same_rows(back.collect(), expected.collect())
    try:
        read_table(spark, path + ".missing", CLAIMS).count()
    except Exception as e:
        assert "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e)
    else:
        raise AssertionError("a missing source must fail")


def test_absent_column_fails(spark, tmp_path):
    path = str(tmp_path / "claims.parquet")
    Book(spark, book_dir("sf0.001")).claims.withColumnRenamed("claim_amount", "amount").write.parquet(path)
    with pytest.raises(ValueError, match="claim_amount"):
        read_table(spark, path, CLAIMS)


def test_profiles_describe_the_stored_table(spark, tmp_path):
    rows = Book(spark, book_dir("sf0.001")).training_rows
    stored = rows.withColumn("F5", F.col("F5").cast("int")).drop("F18").withColumn("Z", F.lit("a"))
    stored.write.parquet(str(tmp_path / "training_rows.parquet"))
    types = {r.column: (r.position, r.type) for r in jobs.column_types(spark, str(tmp_path)).collect()}
    assert types == {c: (i + 1, t) for i, (c, t) in enumerate(stored.dtypes)}
    assert types["F5"][1] == "int" and "F18" not in types and "Z" in types
    assert jobs.table_shape(spark, str(tmp_path)).first().columns == len(stored.columns)
    assert [r.column for r in jobs.null_counts(spark, str(tmp_path)).collect()] == stored.columns


def test_reports_run_on_csv_books_with_a_chosen_year_and_date(spark, tmp_path):
    book, folder = Book(spark, book_dir("sf0.001")), str(tmp_path)
    for name in ("customers", "policies", "claims", "fraud_detection"):
        book.raw(name).write.csv(f"{folder}/{name}.csv", header=True, escape="\"", ignoreLeadingWhiteSpace=False,
                                ignoreTrailingWhiteSpace=False)
    source = book_dir("sf0.001")
    for job, setting in ((jobs.frequent_claimants, {"year": 2023}), (jobs.claim_anomaly_report, {}),
                         (jobs.customer_segmentation_report, {"as_of": dt.date(2024, 6, 30)})):
        assert_same_rows(job(spark, folder, fmt="csv", **setting).collect(), job(spark, source, **setting).collect())
