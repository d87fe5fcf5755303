"""Data-quality checks of the raw book: orphans, copies, mismatches, bad dates.

Reports that join tables silently lose rows whose keys dangle; these checks
name them.  Each is one aggregation or anti-join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.functions.columns import iso_date
from claimscope.session import checkpointed
from claimscope.sources.tables import DATES

DATE_COLUMNS = tuple(DATES.items())


def claim_status_counts(claims: DataFrame) -> DataFrame:
    """Claim rows per exact status text, largest first."""
    return (claims.groupBy("status").agg(F.count(F.lit(1)).alias("claims"))
            .orderBy(F.col("claims").desc(), F.col("status").asc()))


def distinct_policy_types(policies: DataFrame) -> DataFrame:
    """Distinct policy type values as stored (case and spaces matter)."""
    return policies.select("policy_type").distinct()


def _orphans(child: DataFrame, parent: DataFrame, child_key: str, fk: str,
             parent_key: str) -> DataFrame:
    parents = parent.select(F.col(parent_key).alias(fk))
    return (child.select(child_key, fk)
            .join(parents, fk, "left_anti")
            .select(child_key, fk,
                    F.when(F.col(fk).isNull(), F.lit(f"missing {fk}"))
                    .otherwise(F.lit(f"unknown {fk}")).alias("reason")))


def orphan_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Claim rows whose policy id is missing or names no policy."""
    return _orphans(claims, policies, "claim_id", "policy_id", "policy_id")


def orphan_policies(policies: DataFrame, customers: DataFrame) -> DataFrame:
    """Policies whose holder is missing or names no customer."""
    return _orphans(policies, customers, "policy_id", "customer_id", "customer_id")


def redelivered_claims(claims: DataFrame) -> DataFrame:
    """Claim ids delivered more than once, with their number of copies."""
    return (claims.groupBy("claim_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2).orderBy("claim_id"))


def policy_number_mismatches(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Claims whose copied policy number differs from their policy's number."""
    pol = policies.select("policy_id", "policy_number")
    cl = claims.select("claim_id", "policy_id", F.col("policy_number").alias("claim_number"))
    return (cl.join(pol, "policy_id")
            .where(F.col("claim_number").isNotNull()
                   & (F.col("claim_number") != F.col("policy_number")))
            .select("claim_id", "policy_id", "claim_number", "policy_number"))


def invalid_date_rows(table: DataFrame, column: str) -> DataFrame:
    """Rows whose date text is present but not a real ``yyyy-MM-dd`` day."""
    c = F.col(column)
    return table.where(c.isNotNull() & iso_date(c).isNull())


def date_quality(table: DataFrame, table_name: str, column: str) -> DataFrame:
    """Rows, missing, invalid and valid counts of one date column."""
    c = F.col(column)
    return table.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(c.isNull()).alias("missing"),
        F.count_if(c.isNotNull() & iso_date(c).isNull()).alias("invalid"),
        F.count_if(iso_date(c).isNotNull()).alias("valid"),
    ).select(F.lit(table_name.lower()).alias("table_name"), F.lit(column.lower()).alias("column_name"),
             "rows", "missing", "invalid", "valid")


def date_quality_report(tables: dict, quarantine_dir: str | None = None) -> DataFrame:
    """Date quality of every book date column; optionally quarantine bad rows.

    ``tables`` maps table names to raw DataFrames.  With ``quarantine_dir`` the
    rows with invalid date text are written unchanged to
    ``<quarantine_dir>/<table>`` as Parquet.
    """
    parts = []
    for name, column in DATE_COLUMNS:
        if name not in tables:
            continue
        df = tables[name]
        if quarantine_dir:
            invalid_date_rows(df, column).write.mode("overwrite").parquet(
                f"{quarantine_dir.rstrip('/')}/{name}")
        parts.append(date_quality(df, name, column))
    return reduce(DataFrame.unionByName, parts)


def repaired_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Claims with ``stored_policy_id`` and ``outcome``: a lost claim goes to the policy whose number it carries.

    A claim whose policy exists is ``kept`` as it is, even if the numbers disagree.
    Others are ``repaired`` if exactly one policy has their number, else
    ``unresolved``.  Only lost claims are compared by number.
    """
    known = policies.select("policy_id").distinct().withColumn("known", F.lit(True))
    # a hash join holds only policy ids in memory, never a fleet policy's claims
    marked = checkpointed(claims.join(known.hint("shuffle_hash"), "policy_id", "left").withColumn("stored_policy_id", F.col("policy_id")))
    numbers = (policies.where("policy_number IS NOT NULL").groupBy("policy_number")
               .agg(F.min("policy_id").alias("found"), F.count("*").alias("n")).where("n = 1").drop("n"))
    lost = marked.where("known IS NULL").join(numbers.hint("shuffle_hash"), "policy_number", "left").withColumns({
        "policy_id": F.coalesce("found", "policy_id"),
        "outcome": F.when(F.col("found").isNotNull(), "repaired").otherwise("unresolved")})
    columns = [*claims.columns, "stored_policy_id", "outcome"]
    return marked.where("known").withColumn("outcome", F.lit("kept")).select(*columns).unionByName(lost.select(*columns))
