"""Declared schemas of the raw book tables, as the source files deliver them.

Dates arrive as text and are parsed by the typed loaders; money is
decimal(18,2) so sums never depend on partitioning.
"""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(18, 2)

CUSTOMERS = StructType([
    StructField("customer_id", LongType()),
    StructField("name", StringType()),
    StructField("age", IntegerType()),
    StructField("email", StringType()),
    StructField("city", StringType()),
    StructField("registration_date", StringType()),
])

POLICIES = StructType([
    StructField("policy_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("policy_number", StringType()),
    StructField("policy_type", StringType()),
    StructField("annual_premium", MONEY),
    StructField("coverage_amount", MONEY),
    StructField("start_date", StringType()),
    StructField("status", StringType()),
])

CLAIMS = StructType([
    StructField("claim_id", LongType()),
    StructField("policy_id", LongType()),
    StructField("policy_number", StringType()),
    StructField("claim_date", StringType()),
    StructField("claim_amount", MONEY),
    StructField("claim_type", StringType()),
    StructField("status", StringType()),
])

FRAUD_DETECTION = StructType([
    StructField("detection_id", LongType()),
    StructField("claim_id", LongType()),
    StructField("is_fraudulent", BooleanType()),
    StructField("detected_by", StringType()),
    StructField("detection_date", StringType()),
    StructField("confidence_score", DoubleType()),
])

# The classifier's tab-style case tables.  Scoring rows lack the label C.
_CASE_FIELDS = [
    StructField("Index", LongType()),
    StructField("F1", DoubleType()),
    StructField("F2", DoubleType()),
    StructField("F3", DoubleType()),
    StructField("F4", DoubleType()),
    StructField("F5", LongType()),
    StructField("F6", DoubleType()),
    StructField("F7", StringType()),
    StructField("F8", DoubleType()),
    StructField("F9", LongType()),
    StructField("F10", StringType()),
    StructField("F11", DoubleType()),
    StructField("F12", DoubleType()),
    StructField("F13", LongType()),
    StructField("F14", BooleanType()),
    StructField("F15", StringType()),
    StructField("F16", StringType()),
    StructField("F17", StringType()),
    StructField("F18", DoubleType()),
    StructField("F19", LongType()),
    StructField("F20", LongType()),
]
SCORING_ROWS = StructType(list(_CASE_FIELDS))
TRAINING_ROWS = StructType(list(_CASE_FIELDS) + [StructField("C", IntegerType())])

BOOK_SCHEMAS = {
    "customers": CUSTOMERS,
    "policies": POLICIES,
    "claims": CLAIMS,
    "fraud_detection": FRAUD_DETECTION,
    "training_rows": TRAINING_ROWS,
    "scoring_rows": SCORING_ROWS,
}
