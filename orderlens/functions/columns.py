"""Column expressions shared by the reports: money, dates and validity tests.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation and
behave the same whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed exactly: each line amount (a double) is fixed to 10 decimals and added as a
# decimal, so totals do not depend on partitioning or task order; the total is a double again.
MONEY_TYPE = "decimal(38,10)"

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SIGNED_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
SIGNED_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL NULL; other values pass."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def line_amount(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """quantity × unit price, null when either is null or the price is NaN."""
    return col_(quantity) * nan_to_null(price)


def money(c: str | Column) -> Column:
    """A double amount as an exact decimal for summing."""
    return col_(c).try_cast(MONEY_TYPE)


def money_sum(c: str | Column, zero_if_empty: bool = True) -> Column:
    """Exact sum of non-null amounts as a double; 0.0 (or null) when none is non-null."""
    total = F.sum(money(c)).cast("double")
    return F.coalesce(total, F.lit(0.0)) if zero_if_empty else total


def money_mean(c: str | Column) -> Column:
    """Mean of non-null amounts from the exact sum; null when none is non-null."""
    return F.try_divide(F.sum(money(c)).cast("double"), F.count(col_(c)).cast("double"))


def units_sum(c: str | Column = "quantity") -> Column:
    """Sum of non-null units, 0 when none."""
    return F.coalesce(F.sum(col_(c)), F.lit(0)).cast("bigint")


def iso_date(c: str | Column) -> Column:
    """The text as a DATE when it is exactly yyyy-MM-dd naming a real day, else null."""
    c = col_(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def is_iso_date(c: str | Column) -> Column:
    return iso_date(c).isNotNull()


def date_problem(c: str | Column) -> Column:
    """Why a text is not a valid ISO day: missing, format or calendar; null when valid."""
    c = col_(c)
    return (F.when(c.isNull(), F.lit("missing"))
            .when(~c.rlike(ISO_DATE_PATTERN), F.lit("format"))
            .when(F.try_to_date(c, "yyyy-MM-dd").isNull(), F.lit("calendar")))


def order_year(c: str | Column = "order_date") -> Column:
    return F.year(col_(c)).cast("int")


def order_month(c: str | Column = "order_date") -> Column:
    return F.month(col_(c)).cast("int")


def order_quarter(c: str | Column = "order_date") -> Column:
    return F.quarter(col_(c)).cast("int")


def relative_close(left: Column, right: Column, tolerance: float = 1e-9) -> Column:
    """True when two values differ by at most ``tolerance`` of the larger magnitude."""
    scale = F.greatest(F.abs(left), F.abs(right))
    return (scale == 0) | (F.abs(left - right) <= F.lit(tolerance) * scale)
