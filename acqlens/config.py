"""Report settings: the app, the inclusive analysis window, the flat bid and
the cashout rate."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Bids and rates are exact decimals; these widths keep every product exact
# (see acqlens.functions.money).
BID_TYPE = DecimalType(12, 6)
RATE_TYPE = DecimalType(7, 6)


@dataclass(frozen=True)
class ReportConfig:
    """One analysis setting.

    ``window_start`` and ``window_end`` bound both installs and revenue,
    inclusive.  ``bid`` is the cost per install, the same for every network,
    and ``cashout_rate`` the share of revenue paid back to users.
    """

    app_id: int = 174
    window_start: date = date(2024, 4, 1)
    window_end: date = date(2024, 4, 30)
    bid: Decimal = field(default=Decimal("2.0"))
    cashout_rate: Decimal = field(default=Decimal("0.10"))

    def __post_init__(self):
        object.__setattr__(self, "bid", Decimal(str(self.bid)))
        object.__setattr__(self, "cashout_rate", Decimal(str(self.cashout_rate)))
        if not (Decimal(0) <= self.cashout_rate < Decimal(1)):
            raise ValueError("cashout_rate must satisfy 0 <= rate < 1")
        if self.bid < 0:
            raise ValueError("bid must be >= 0")
        if self.window_start > self.window_end:
            raise ValueError("window_start must not be after window_end")

    @property
    def breakeven_arpi(self) -> float:
        """Revenue per install at which net profit is zero: bid / (1 - rate)."""
        return float(self.bid / (Decimal(1) - self.cashout_rate))

    def bid_col(self) -> Column:
        return F.lit(self.bid).cast(BID_TYPE)

    def rate_col(self) -> Column:
        return F.lit(self.cashout_rate).cast(RATE_TYPE)

    def start_col(self) -> Column:
        return F.lit(self.window_start)

    def end_col(self) -> Column:
        return F.lit(self.window_end)

    def replace(self, **changes) -> "ReportConfig":
        values = {
            "app_id": self.app_id,
            "window_start": self.window_start,
            "window_end": self.window_end,
            "bid": self.bid,
            "cashout_rate": self.cashout_rate,
        }
        values.update(changes)
        return ReportConfig(**values)


DEFAULT_CONFIG = ReportConfig()
