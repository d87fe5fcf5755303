"""Column expressions shared by the jobs (all JVM-side, no Python UDFs)."""

from claimscope.functions.columns import (
    AGE_BANDS,
    age_band,
    age_band_order,
    blank_to,
    clip,
    iso_date,
    nan_to_null,
    rounded_ratio,
    safe_divide,
    strict_iso_date,
)

__all__ = [
    "AGE_BANDS",
    "age_band",
    "age_band_order",
    "blank_to",
    "clip",
    "iso_date",
    "nan_to_null",
    "rounded_ratio",
    "safe_divide",
    "strict_iso_date",
]
