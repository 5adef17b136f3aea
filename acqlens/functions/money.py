"""Exact money arithmetic.

Amounts are DECIMAL(18,6).  Sums, products and comparisons stay in decimals
whose widths are chosen so that Spark never drops scale, and only the final
output is rounded (half away from zero) or turned into a double.  That keeps
totals independent of partitioning and order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from acqlens.config import BID_TYPE, RATE_TYPE

# Widths that keep gross * (1 - rate) - bid * installs exact within 38 digits.
GROSS_TYPE = DecimalType(24, 6)
COUNT_TYPE = DecimalType(18, 0)
REVENUE_OUT = DecimalType(38, 6)


def as_gross(total: Column) -> Column:
    return total.cast(GROSS_TYPE)


def keep_share(rate: Column) -> Column:
    """1 - cashout rate, exact."""
    return (F.lit(1) - rate.cast(RATE_TYPE)).cast(RATE_TYPE)


def acquisition_cost(installs: Column, bid: Column) -> Column:
    return bid.cast(BID_TYPE) * installs.cast(COUNT_TYPE)


def cashout(gross: Column, rate: Column) -> Column:
    return as_gross(gross) * rate.cast(RATE_TYPE)


def net_after_cashout(gross: Column, rate: Column) -> Column:
    """Revenue kept after paying users their cashout share."""
    return as_gross(gross) * keep_share(rate)


def net_profit(gross: Column, installs: Column, bid: Column, rate: Column) -> Column:
    """gross * (1 - rate) - bid * installs, unrounded and exact."""
    return net_after_cashout(gross, rate) - acquisition_cost(installs, bid)


def is_profitable(gross: Column, installs: Column, bid: Column, rate: Column) -> Column:
    """Break-even test on unrounded values: gross * (1 - rate) >= bid * N,
    the same as ARPI >= bid / (1 - rate)."""
    return net_after_cashout(gross, rate) >= acquisition_cost(installs, bid)


def status(gross: Column, installs: Column, bid: Column, rate: Column) -> Column:
    return F.when(is_profitable(gross, installs, bid, rate), F.lit("profitable")) \
        .otherwise(F.lit("loss"))


def rounded(value: Column, places: int) -> Column:
    """Round half away from zero and fix the output scale."""
    return F.round(value, places).cast(DecimalType(38, places))


def per_install(gross: Column, installs: Column, places: int = 4) -> Column:
    """Revenue per install, rounded; NULL when there are no installs."""
    return rounded(F.try_divide(as_gross(gross), installs.cast(COUNT_TYPE)), places)


def percent(part: Column, whole: Column, places: int = 1) -> Column:
    return rounded(F.try_divide(part.cast(COUNT_TYPE) * F.lit(100), whole.cast(COUNT_TYPE)),
                   places)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Unrounded ratio as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
