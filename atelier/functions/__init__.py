"""Scalar column expressions."""

from atelier.functions.columns import (
    any_null,
    changed,
    days_to_complete,
    exact_mean,
    first_null_column,
    key_text,
    median_days,
    money,
    normalize_status,
    platform_fee,
    report_period,
    utc_date,
)

__all__ = [
    "any_null",
    "changed",
    "days_to_complete",
    "exact_mean",
    "first_null_column",
    "key_text",
    "median_days",
    "money",
    "normalize_status",
    "platform_fee",
    "report_period",
    "utc_date",
]
