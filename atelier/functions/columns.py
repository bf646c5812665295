"""Scalar column expressions shared by the loaders, the report and the audits.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from atelier import schemas as S


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def report_period(created: str | Column = "order_created_date") -> Column:
    """'YYYY-MM' of a date.  ``MM`` is the month; ``mm`` would be minutes."""
    return F.date_format(col(created), "yyyy-MM")


def days_to_complete(
    created: str | Column = "order_created_date",
    completed: str | Column = "order_completion_date",
) -> Column:
    """Whole days from creation to completion; NULL without a completion date."""
    return F.datediff(col(completed), col(created))


def normalize_status(status: str | Column = "order_status") -> Column:
    """Fold the raw spellings of 'in progress' into 'in_progress'; keep everything else."""
    c = col(status)
    return F.when(c.isin(*S.IN_PROGRESS_SPELLINGS), F.lit(S.STATUS_IN_PROGRESS)).otherwise(c)


def money(c: str | Column, precision: int = 15, scale: int = 2) -> Column:
    """Round half-up to ``scale`` places; overflow of the precision raises."""
    return col(c).cast(f"decimal({precision},{scale})")


def platform_fee(total: str | Column, rate: str = S.PLATFORM_FEE_RATE) -> Column:
    """The platform's share of a summed spend, rounded once after summing."""
    return money(col(total) * F.lit(Decimal(rate)))


def exact_mean(total: str | Column, count: str | Column, precision: int = 10, scale: int = 2) -> Column:
    """Mean of a decimal sum over a count, rounded half-up once.

    Dividing by the count as a decimal keeps 15 fractional digits, so the
    final rounding never sees a value already rounded across a half-way point.
    """
    return money(col(total) / col(count).cast("decimal(20,0)"), precision, scale)


def median_days(days: str | Column) -> Column:
    """Exact interpolated median of day counts, half-up to one decimal (NULL if none)."""
    return F.median(col(days)).cast("decimal(10,1)")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / F.lit(86400)).cast("int"))


def key_text(*cols: str | Column) -> Column:
    """Natural key values joined by '|': dates as YYYY-MM-DD, NULL as empty."""
    return F.concat_ws("|", *[F.coalesce(col(c).cast("string"), F.lit("")) for c in cols])


def first_null_column(columns: list[str]) -> Column:
    """Name of the first column in ``columns`` that is NULL, or NULL when none is."""
    expr = F.lit(None).cast("string")
    for name in reversed(columns):
        expr = F.when(F.col(name).isNull(), F.lit(name)).otherwise(expr)
    return expr


def any_null(columns: list[str]) -> Column:
    expr = F.lit(False)
    for name in columns:
        expr = expr | F.col(name).isNull()
    return expr


def changed(old: list[Column], new: list[Column]) -> Column:
    """True when any pair differs, comparing NULLs as equal values."""
    expr = F.lit(False)
    for o, n in zip(old, new, strict=True):
        expr = expr | ~o.eqNullSafe(n)
    return expr
