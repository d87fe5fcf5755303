import datetime as dt
from decimal import Decimal

import pytest

from claimscope.functions.columns import age_band, iso_date, rounded_ratio, strict_iso_date


def test_age_bands(spark):
    df = spark.createDataFrame([(a,) for a in (17, 18, 30, 31, 50, 51, None, 130, 999, -1)], "age int")
    got = [r[0] for r in df.select(age_band("age")).collect()]
    assert got == ["Other", "Young", "Young", "Middle-aged", "Middle-aged", "Senior", "Other",
                   "Senior", "Senior", "Other"]


def test_iso_date_accepts_only_real_days(spark):
    texts = ["2024-01-01", "2023-02-30", "2021-13-01", "0000-00-00", "N/A", "", "31/12/2021",
             "2022/07/14", " 2024-01-01", "2204-03-04", None, "-2024-01-01", "+12024-01-01", "2024-01-01\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(iso_date("t")).collect()]
    assert got == [dt.date(2024, 1, 1), None, None, None, None, None, None, None, None,
                   dt.date(2204, 3, 4), None, None, None, None]


@pytest.mark.parametrize("text", ["junk", "-2024-01-01", "+12024-01-01"])
def test_strict_date_fails_the_job(spark, text):
    df = spark.createDataFrame([("2024-01-01",), (text,)], "t string")
    with pytest.raises(Exception, match="unparsable date"):
        df.select(strict_iso_date("t", "t")).collect()


def test_rounded_ratio_is_exact_half_up(spark):
    rows = [(Decimal("2469.13"), 2), (Decimal("-2469.13"), 2), (Decimal("1.00"), 3),
            (Decimal("2.00"), 3), (Decimal("10.00"), 0), (None, 4),
            # 0.005 below a half-cent boundary only in the ninth decimal
            (Decimal("100004999.99"), 10_000_000)]
    df = spark.createDataFrame(rows, "s decimal(38,2), n long")
    got = [r[0] for r in df.select(rounded_ratio("s", "n")).collect()]
    assert got == [Decimal("1234.57"), Decimal("-1234.57"), Decimal("0.33"), Decimal("0.67"),
                   None, None, Decimal("10.00")]
