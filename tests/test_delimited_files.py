"""Headed CSV and tab-separated books: line breaks, quotes, missing values, column order."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from claimscope import jobs
from claimscope.sources.delimited import MISSING_TEXTS, read_delimited
from claimscope.sources.schemas import CLAIMS
from claimscope.sources.tables import Book, read_table
from book_testing import assert_same_rows, book_dir

BOOK = ("customers", "policies", "claims", "fraud_detection")


def test_any_text_survives_however_a_file_is_cut(spark, tmp_path):
    """Made-up awkward fields, read in blocks much smaller than some records."""
    draw = random.Random(2)
    pieces = ["a", '"', "\n", ",", " ", "NA", "é", "\r\n", "x" * 40, "\t"]
    rows = [["".join(draw.choices(pieces, k=draw.randint(0, 12))) for _ in range(3)] for _ in range(400)]
    rows[7][1] = "line\n" * 3000  # spans several blocks
    names = ["b", "a", "c"]
    for part, order in enumerate(([0, 1, 2], [2, 0, 1])):
        text = io.StringIO(newline="")
        writer = csv.writer(text, quoting=csv.QUOTE_ALL, lineterminator="\n")
        writer.writerow([names[i] for i in order])
        writer.writerows([[row[i] for i in order] for row in rows[part::2]])
        (tmp_path / f"part{part}.csv").write_text(text.getvalue(), newline="")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000b")
    try:
        found = read_delimited(spark, str(tmp_path), ["a", "b", "c"])
        assert sorted(tuple(r) for r in found.collect()) == sorted((r[1], r[0], r[2]) for r in rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_only_bare_tokens_are_missing(spark, tmp_path):
    tokens = [*MISSING_TEXTS, "na", " NA", "0"]
    path = tmp_path / "t.csv"
    path.write_text("id,bare,quoted\n" + "".join(f'{i},{t},"{t}"\n' for i, t in enumerate(tokens)))
    rows = read_delimited(spark, str(path), ["id", "bare", "quoted"]).collect()
    assert {int(r.id): (r.bare, r.quoted) for r in rows} == {
        i: (None if t in MISSING_TEXTS else t, t) for i, t in enumerate(tokens)}


def test_records_find_their_header_without_being_gathered_by_file(spark, tmp_path):
    for name, text in {"empty": "", "bare": "a,b\n", "first": "a,b\n1,x\n1,x\n,\n", "second": "b,a\ny,2\n"}.items():
        (tmp_path / f"{name}.csv").write_text(text)
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the files were large
    try:
        found = read_delimited(spark, str(tmp_path), ["a", "b"])
        assert sorted(tuple(r) for r in found.fillna("-").collect()) == [("-", "-"), ("1", "x"), ("1", "x"), ("2", "y")]
        assert "SortMergeJoin" not in found._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)


def test_columns_are_found_by_name_and_absent_ones_fail(spark, tmp_path):
    claims = Book(spark, book_dir("sf0.001")).claims
    path = str(tmp_path / "claims.tsv")
    claims.select(*claims.columns[::-1]).write.option("sep", "\t").csv(path, header=True)
    plain = claims.select(*[F.when(~F.col(c).isin(*MISSING_TEXTS[1:]), F.col(c)).alias(c) if t == "string" else F.col(c)
                            for c, t in claims.dtypes])
    assert_same_rows(read_table(spark, path, CLAIMS, "tsv").collect(), plain.collect())
    claims.drop("claim_amount").write.csv(str(tmp_path / "claims.csv"), header=True)
    with pytest.raises(Exception, match="claim_amount"):
        read_table(spark, str(tmp_path / "claims.csv"), CLAIMS, "csv").collect()


def test_import_reports_each_column_and_serves_reports(spark, tmp_path):
    """A made-up book of a few rows with one kind of fault each."""
    (tmp_path / "customers.csv").write_text(
        'age,customer_id,name,email,city,registration_date\n'
        '30,1,"Ann\nLee",,"NA",2020-01-31\n'
        'old,2,"She said ""hi""",NA,Oslo ,2023-02-30\n'
        ' 7,3,,x,,N/A\n')
    (tmp_path / "policies.csv").write_text(
        "policy_id,customer_id,policy_number,policy_type,annual_premium,coverage_amount,start_date,status\n"
        "1,1,P1,AUTO,10.50,100.005,2024-01-01,ACTIVE\n")
    (tmp_path / "claims.csv").write_text(
        "claim_id,policy_id,policy_number,claim_date,claim_amount,claim_type,status\n" +
        "".join(f"{i},1,P1,2024-03-0{i},5.00,FIRE,DENIED\n" for i in (1, 2, 3)))
    (tmp_path / "fraud_detection.csv").write_text(
        "detection_id,claim_id,is_fraudulent,detected_by,detection_date,confidence_score\n1,1,True,,2024-04-01,0.5\n2,2,1,,,nan\n")
    out = str(tmp_path / "typed")
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in jobs.import_csv_book(spark, str(tmp_path), out).collect()}
    assert len(report) == 6 + 8 + 7 + 6 and all(r[0] == sum(r[1:]) for r in report.values())
    assert report["customers", "name"] == (3, 1, 0, 2) and report["customers", "city"] == (3, 1, 0, 2)
    assert report["customers", "age"] == (3, 0, 2, 1) and report["customers", "registration_date"] == (3, 1, 1, 1)
    assert report["policies", "coverage_amount"] == (1, 0, 1, 0) and report["fraud_detection", "is_fraudulent"] == (2, 0, 1, 1)
    names = {r.customer_id: r.name for r in spark.read.parquet(f"{out}/customers.parquet").collect()}
    assert names == {1: "Ann\nLee", 2: 'She said "hi"', 3: None}
    assert dict(spark.read.parquet(f"{out}/claims.parquet").dtypes)["claim_date"] == "date"
    assert [tuple(r)[:1] for r in jobs.frequent_claimants(spark, out, year=2024).collect()] == [(1,)]
    assert jobs.frequent_claimants(spark, out, year=2023).count() == 0
