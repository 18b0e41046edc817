"""Exact arithmetic on monetary amounts and ratios. Ties round away from zero (HALF_UP), as on an invoice."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgemart.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(12,2)"
MONEY_TOTAL_TYPE = "decimal(22,2)"
RATE_TYPE = "decimal(5,4)"


def rate_or_zero(rate: ColumnOrName) -> Column:
    """Return the fee rate, defaulting to zero for channels without one."""
    return F.coalesce(as_column(rate).cast(RATE_TYPE), F.lit(0).cast(RATE_TYPE))


def channel_fee(gross: ColumnOrName, rate: ColumnOrName) -> Column:
    """Compute the channel fee on a gross amount, rounded to cents."""
    return F.round(as_column(gross) * as_column(rate), 2).cast(MONEY_TYPE)


def net_revenue(gross: ColumnOrName, rate: ColumnOrName) -> Column:
    """Compute host revenue after fees. It is rounded independently, so fee plus net can exceed gross by a cent."""
    return F.round(as_column(gross) * (1 - as_column(rate)), 2).cast(MONEY_TYPE)


def price_per_night(gross: ColumnOrName, nights: ColumnOrName) -> Column:
    """Divide the gross amount by nights, rounded to cents. Return null for a zero-night stay."""
    return F.round(F.try_divide(gross, nights), 2).cast(MONEY_TYPE)


def sum_money(amount: ColumnOrName) -> Column:
    """Sum the amounts in a group, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def amount_or_zero(amount: ColumnOrName) -> Column:
    """Return the amount, replacing null with zero."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents."""
    return (as_column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to a decimal amount."""
    return (as_column(cents) * F.lit(Decimal("0.01"))).cast(MONEY_TOTAL_TYPE)


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Perform integer division, truncating toward zero."""
    return F.call_function("div", as_column(dividend), as_column(divisor))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded ratio as a double, or null if the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return one count as a percentage of another, rounded to one decimal place.

    Integer arithmetic keeps ties exact: with doubles, 23 of 80 would round down to 28.7.
    """
    numerator = as_column(numerator).cast("bigint")
    denominator = as_column(denominator).cast("bigint")
    tenths = integer_divide(numerator * 2000 + denominator, denominator * 2)
    return (tenths * F.lit(Decimal("0.1"))).cast("decimal(4,1)")
