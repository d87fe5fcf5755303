"""Readers for the raw book and the typed views the reports work on.

Raw tables are read with declared schemas (never inferred), so a missing
source fails at once and column pruning and filter pushdown reach the files.
The typed loaders only parse dates and rename the two status columns; no row
is dropped, merged or trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, DecimalType, IntegralType, StringType, StructField, StructType

from claimscope.functions.columns import iso_date, nan_to_null, strict_iso_date
from claimscope.sources.delimited import MISSING_TEXTS, read_delimited
from claimscope.sources.schemas import BOOK_SCHEMAS

def fitted(text: Column, kind: DataType) -> Column:
    """Text as a value of a type, NULL where it doesn't fit.

    Numbers have no spaces around them, money no more decimals than its type,
    and truth values are ``true`` or ``false`` in any case.
    """
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, DateType):
        return iso_date(text)
    if isinstance(kind, BooleanType):
        return F.when(F.lower(text).isin("true", "false"), F.lower(text) == "true")
    value = text.try_cast(kind)
    exact = text.try_cast("decimal(38,18)") == value if isinstance(kind, (DecimalType, IntegralType)) else F.lit(True)
    return F.when(text.rlike(r"\A\S+\z") & exact, value)


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
               missing: tuple[str, ...] = MISSING_TEXTS) -> DataFrame:
    """Read one table with a declared schema; a missing path or column raises.

    Delimited files (``csv``, ``tsv``) carry a header with the schema's names in
    any order.  Their unquoted ``missing`` texts become NULL, and so does text
    that doesn't fit its column.  Dates that Parquet files hold as such come as text.
    """
    if fmt == "parquet":
        stored = {f.name: f.dataType for f in spark.read.parquet(path).schema}
        absent = set(schema.fieldNames()) - set(stored)
        if absent:
            raise ValueError(f"{path} lacks the columns {', '.join(sorted(absent))}")
        dated = {f.name for f in schema if isinstance(f.dataType, StringType) and isinstance(stored[f.name], DateType)}
        rows = spark.read.schema(StructType([StructField(f.name, stored[f.name] if f.name in dated else f.dataType) for f in schema])).parquet(path)
        return rows.withColumns({c: F.col(c).cast("string") for c in dated}) if dated else rows
    separators = {"csv": ",", "tsv": "\t"}
    if fmt not in separators:
        raise ValueError(f"unknown format {fmt!r}")
    texts = read_delimited(spark, path, schema.fieldNames(), separators[fmt], missing)
    return texts.select(*[fitted(F.col(f.name), f.dataType).alias(f.name) for f in schema])


def book_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet",
               missing: tuple[str, ...] = MISSING_TEXTS) -> DataFrame:
    """Read ``<data_dir>/<name>.<fmt>`` with the table's declared schema."""
    suffix = {"parquet": "parquet", "csv": "csv", "tsv": "tsv"}[fmt]
    return read_table(spark, f"{data_dir.rstrip('/')}/{name}.{suffix}",
                      BOOK_SCHEMAS[name], fmt, missing)


class Book:
    """The raw tables of one insurance book stored under a folder.

    Delimited files are read once, whichever reports use them.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet",
                 missing: tuple[str, ...] = MISSING_TEXTS):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self.missing = missing
        self._read: dict[str, DataFrame] = {}

    def stored(self, name: str) -> DataFrame:
        """A Parquet table as it is stored: its own columns, order and types."""
        return self.spark.read.parquet(f"{self.data_dir.rstrip('/')}/{name}.parquet")

    def raw(self, name: str) -> DataFrame:
        if name not in self._read:
            self._read[name] = book_table(self.spark, self.data_dir, name, self.fmt, self.missing)
        return self._read[name]

    @property
    def customers(self) -> DataFrame:
        return self.raw("customers")

    @property
    def policies(self) -> DataFrame:
        return self.raw("policies")

    @property
    def claims(self) -> DataFrame:
        return self.raw("claims")

    @property
    def fraud_detection(self) -> DataFrame:
        return self.raw("fraud_detection")

    @property
    def training_rows(self) -> DataFrame:
        return self.raw("training_rows")

    @property
    def scoring_rows(self) -> DataFrame:
        return self.raw("scoring_rows")


def typed_customers(customers: DataFrame) -> DataFrame:
    """Customers with ``registration_date`` as a date (invalid text gives NULL)."""
    return customers.withColumn("registration_date", iso_date("registration_date"))


def typed_policies(policies: DataFrame) -> DataFrame:
    """Policies with ``start_date`` as a date; status text is kept as stored."""
    return policies.withColumn("start_date", iso_date("start_date"))


def typed_claims(claims: DataFrame) -> DataFrame:
    """Claims with ``claim_date`` as a date and the status named ``claim_status``.

    Redelivered copies of a claim stay as separate rows.
    """
    return (claims.withColumn("claim_date", iso_date("claim_date"))
            .withColumnRenamed("status", "claim_status"))


def typed_fraud_checks(fraud: DataFrame) -> DataFrame:
    """Fraud checks with ``detection_date`` as a date and NaN scores as NULL."""
    return (fraud.withColumn("detection_date", iso_date("detection_date"))
            .withColumn("confidence_score", nan_to_null("confidence_score")))


CLASSIFIER_FEATURES = ("F1", "F2", "F3", "F4", "F19", "F20")


def typed_classifier_rows(rows: DataFrame) -> DataFrame:
    """Case rows with the model features as double (NaN as NULL) and strict dates.

    F15 and F16 must be valid ``yyyy-MM-dd`` text or NULL; anything else fails
    the job instead of silently becoming NULL.  The label C is kept when the
    table has it.
    """
    cols = [F.col("Index").cast("long").alias("Index")]
    cols += [nan_to_null(c).alias(c) for c in CLASSIFIER_FEATURES]
    cols += [strict_iso_date("F15", "F15").alias("F15"),
             strict_iso_date("F16", "F16").alias("F16")]
    if "C" in rows.columns:
        cols.append(F.col("C").cast("int").alias("C"))
    return rows.select(*cols)


# Date columns of the book's tables, which arrive as text.
DATES = {"customers": "registration_date", "policies": "start_date", "claims": "claim_date", "fraud_detection": "detection_date"}


def import_table(spark: SparkSession, path: str, name: str, target: str) -> DataFrame:
    """Write a delimited book table with its real types and report what each column held.

    One row per column: fields that are ``missing``, ``invalid`` (text that doesn't fit
    the type) and ``valid``.  The written table has NULL for the first two.  The
    counts are taken while the table is written, so the file is read once.
    """
    fields = [StructField(f.name, DateType()) if f.name == DATES[name] else f for f in BOOK_SCHEMAS[name]]
    texts = read_delimited(spark, path, [f.name for f in fields])
    both = texts.select(*texts.columns, *[fitted(F.col(f.name), f.dataType).alias(f"typed_{f.name}") for f in fields])
    seen = Observation()
    (both.observe(seen, F.count("*").alias("rows"), *[F.count(c).alias(c) for c in both.columns])
     .select(*[F.col(f"typed_{f.name}").alias(f.name) for f in fields]).write.mode("overwrite").parquet(target))
    counts = seen.get
    report = [(name, f.name, counts["rows"], counts["rows"] - counts[f.name], counts[f.name] - counts[f"typed_{f.name}"],
               counts[f"typed_{f.name}"]) for f in fields]
    return spark.createDataFrame(report, "table_name string, column_name string, rows long, missing long, invalid long, valid long")
