"""Column expressions shared by the operators (all JVM-side, codegen-friendly)."""

from creditlens.functions.columns import (
    band,
    band_order,
    clean_text,
    flag,
    is_missing,
    month_start,
    nan_to_null,
    null_safe_key,
    quarter_label,
    split_bucket,
    utc_date,
)

__all__ = [
    "band",
    "band_order",
    "clean_text",
    "flag",
    "is_missing",
    "month_start",
    "nan_to_null",
    "null_safe_key",
    "quarter_label",
    "split_bucket",
    "utc_date",
]
