"""Declared schemas of the stored and landed tables.

Reads always pass a schema, so a landed file with a drifted or missing column
fails or fills with NULL instead of silently changing types downstream.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, D, F, L, T, I, B = StringType(), DateType(), DoubleType(), LongType(), TimestampType(), IntegerType(), BooleanType()

LISTING_PAGES = _schema(
    ("page_id", L), ("url", S), ("fetched_at", T), ("http_status", I), ("html", S),
)

# The attribute columns of the constituent list, after header cleaning.
TICKER_ATTRIBUTES = (
    "Security", "GICS_Sector", "GICS_Sub_Industry", "Headquarters_Location",
    "Date_added", "CIK", "Founded",
)

TICKERS = _schema(("Ticker", S), *[(c, S) for c in TICKER_ATTRIBUTES], ("Updated", T))

DAILY_BARS = _schema(
    ("Ticker", S), ("Date", D), ("Open", F), ("High", F), ("Low", F), ("Close", F),
    ("Volume", L), ("Updated", T),
)

DAILY_FEED = _schema(
    ("Ticker", S), ("Date", S), ("Open", F), ("High", F), ("Low", F), ("Close", F),
    ("Volume", F), ("Dividends", F), ("Stock_Splits", F), ("batch_id", L), ("landed_at", T),
)

INTRADAY_BARS = _schema(
    ("Ticker", S), ("Datetime", T), ("Open", F), ("High", F), ("Low", F), ("Close", F),
    ("Volume", L), ("Updated", T),
)

INTRADAY_FEED = _schema(
    ("fetch_id", L), ("Ticker", S), ("Datetime", S), ("Open", F), ("High", F), ("Low", F),
    ("Close", F), ("Volume", F), ("interval", S), ("period", S), ("fetched_at", T),
)

PRICES_WITH_RETURNS = _schema(*[(f.name, f.dataType) for f in DAILY_BARS.fields], ("Return", F))

INDICATORS = _schema(
    ("Ticker", S), ("Date", D), ("Close", F), ("High_52W", F), ("Low_52W", F), ("ATR", F),
    ("KCUpper", F), ("KCLower", F), ("Updated", T),
)

AGG_PRICES = _schema(
    ("Ticker", S), ("Security", S), ("OneMonthPrices", ArrayType(F, True)),
    ("OneQuarterPrices", ArrayType(F, True)),
)

AGG_RETURNS = _schema(
    ("Ticker", S), ("Security", S), ("TotalReturn", F), ("OneWeekReturn", F),
    ("OneMonthReturn", F), ("OneQuarterReturn", F), ("OneYearReturn", F),
)

REJECTS = _schema(("source", S), ("source_id", L), ("Ticker", S), ("raw", S), ("reason", S))

CHANNEL_ALERTS = _schema(("Ticker", S), ("Session", D), ("Signal", S), ("RaisedAt", T), ("Datetime", T), ("Price", F))

# Stored tables by name, as the store and the landed folders hold them.
TABLES = {
    "listing_pages": LISTING_PAGES,
    "tickers": TICKERS,
    "daily_bars": DAILY_BARS,
    "daily_feed": DAILY_FEED,
    "intraday_bars": INTRADAY_BARS,
    "intraday_feed": INTRADAY_FEED,
    "prices_with_returns": PRICES_WITH_RETURNS,
    "indicators": INDICATORS,
    "agg_prices": AGG_PRICES,
    "agg_returns": AGG_RETURNS,
    "rejects": REJECTS,
    "channel_alerts": CHANNEL_ALERTS,
}

BAR_MEASURES = ("Open", "High", "Low", "Close", "Volume")
