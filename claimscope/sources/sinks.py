"""Sinks for reports, predictions and typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv_report(df: DataFrame, path: str) -> None:
    """Headed CSV, overwriting; quotes are escaped by doubling, as spreadsheets expect."""
    (df.write.mode("overwrite")
     .option("header", True).option("escape", '"')
     .csv(path))


def write_tsv_predictions(df: DataFrame, path: str) -> None:
    """Tab-separated text without a header, overwriting."""
    df.write.mode("overwrite").option("header", False).option("sep", "\t").csv(path)


def write_table(df: DataFrame, path: str) -> None:
    """Typed table as Parquet, overwriting."""
    df.write.mode("overwrite").parquet(path)
