"""Display text and gain/loss classes for the screener and sector views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.display import fixed, gain_loss, period_label
from tickframe.plans.views import PERIOD_COLUMNS, RETURN_COLUMNS


def _unpivot(df: DataFrame, ids: list[str], columns: list[str]) -> DataFrame:
    return df.unpivot(ids, columns, "Period", "Value")


def return_direction(screener_rows: DataFrame, zero_is_gain: bool = False) -> DataFrame:
    """One row per screener row and return column, classed as gain or loss.

    Tables class a zero as a loss; the sector chart, with ``zero_is_gain``,
    as a gain.
    """
    long = _unpivot(screener_rows.select("Ticker", *RETURN_COLUMNS), ["Ticker"], RETURN_COLUMNS)
    return long.select("Ticker", "Period", "Value", gain_loss(F.col("Value"), zero_is_gain).alias("Flag"))


def screener_report(screener_rows: DataFrame) -> DataFrame:
    """The screener as text: '$12.30', '-1.05%', '2.10', '48.5%', and '-' for missing values."""
    def dash(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit("-")).alias(c)

    return screener_rows.select(
        dash("Ticker"), dash("Security"), dash("GICS_Sector"),
        fixed(F.col("Price"), 2, prefix="$").alias("Price"),
        *[fixed(F.col(c), 2, suffix="%").alias(c) for c in RETURN_COLUMNS],
        fixed(F.col("ATR"), 2).alias("ATR"),
        fixed(F.col("Position_52W_pct"), 1, suffix="%").alias("Position_52W_pct"),
    )


def sector_report(sector_rows: DataFrame) -> DataFrame:
    """One row per sector and period: label, value, percent text and gain/loss (zero is a gain)."""
    long = _unpivot(sector_rows.select("Sector", *PERIOD_COLUMNS), ["Sector"], PERIOD_COLUMNS)
    return long.select(
        "Sector",
        period_label(F.col("Period")).alias("Period"),
        "Value",
        fixed(F.col("Value"), 2, suffix="%").alias("Text"),
        gain_loss(F.col("Value"), zero_is_gain=True).alias("Flag"),
    )
