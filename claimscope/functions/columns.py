"""Reusable column expressions.

Everything here builds a ``Column`` from built-in functions so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_FORMAT = "yyyy-MM-dd"

# Age bands of the demographic reports, in report order.  Anything outside
# them, a missing age included, is "Other".
AGE_BANDS = ("Young", "Middle-aged", "Senior", "Other")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: Column | str) -> Column:
    """Date from exact ``yyyy-MM-dd`` text naming a real day, else NULL.

    The parser alone would also take a sign and years of more than four digits.
    """
    text = _col(c)
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, ISO_DATE_FORMAT))


def strict_iso_date(c: Column | str, name: str) -> Column:
    """Date from ``yyyy-MM-dd`` text; any other non-null text fails the job.

    ``raise_error`` makes the failure independent of the session's ANSI mode.
    """
    text = _col(c)
    parsed = iso_date(text)
    return (F.when(text.isNotNull() & parsed.isNull(),
                   F.raise_error(F.concat(F.lit(f"unparsable date in {name}: "), text)))
            .otherwise(parsed))


def nan_to_null(c: Column | str) -> Column:
    """Double value with NaN turned into NULL."""
    v = _col(c).cast("double")
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)


def age_band(age: Column | str) -> Column:
    """18-30 Young, 31-50 Middle-aged, 51 and over Senior, else Other."""
    a = _col(age)
    return (F.when(a.between(18, 30), F.lit("Young"))
            .when(a.between(31, 50), F.lit("Middle-aged"))
            .when(a >= 51, F.lit("Senior"))
            .otherwise(F.lit("Other")))


def age_band_order(band: Column | str) -> Column:
    """Sort position of an age band in report order."""
    b = _col(band)
    expr = F.when(b == AGE_BANDS[0], F.lit(0))
    for i, name in enumerate(AGE_BANDS[1:], start=1):
        expr = expr.when(b == name, F.lit(i))
    return expr.otherwise(F.lit(len(AGE_BANDS)))


def blank_to(c: Column | str, default: str) -> Column:
    """Replace NULL or empty text with ``default``; other text is kept as is."""
    return F.coalesce(F.nullif(_col(c), F.lit("")), F.lit(default))


def safe_divide(a: Column | str, b: Column | str) -> Column:
    """a / b as double, 0 where the quotient is undefined or infinite."""
    q = F.try_divide(_col(a).cast("double"), _col(b).cast("double"))
    return F.coalesce(F.when(F.isnan(q), None).otherwise(q), F.lit(0.0))


def clip(c: Column | str, lower, upper) -> Column:
    """Bound a value to [lower, upper]."""
    return F.least(F.greatest(_col(c), F.lit(lower)), F.lit(upper))


def rounded_ratio(numerator: Column | str, denominator: Column | str,
                  scale: int = 2) -> Column:
    """numerator / denominator rounded half-up to ``scale`` decimals, exactly.

    ``numerator`` is an exact number (integer or decimal with at most
    ``scale`` decimals, such as a sum of money) and ``denominator`` a positive
    count.  Decimal division in Spark keeps only a few digits of scale once
    precision runs out, so rounding its result again can be off by one unit
    for large groups; this works on whole units instead:
    ``sign(n) * ((2|n| + d) div (2d))`` with ``n`` in units of 10^-scale.
    NULL when either side is NULL or the denominator is 0.
    """
    unit = 10 ** scale
    n = (_col(numerator).cast("decimal(38,%d)" % scale) * F.lit(unit)).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    x = F.abs(n) * F.lit(2) + d
    y = d * F.lit(2)
    whole = ((x - F.pmod(x, y)) / y).cast("decimal(38,0)")
    signed = F.when(n < 0, -whole).otherwise(whole)
    result = (signed / F.lit(unit)).cast("decimal(38,%d)" % scale)
    return F.when(d > 0, result)
