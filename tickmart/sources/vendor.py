"""Extraction from the vendor feed: history window, adjustment, rounding, tagging.

The vendor feed is one long table of daily bars for every symbol the vendor
serves. Tracked tickers come from the listings table, which grows with the
number of symbols (not bars); joins against it are left to AQE, which
broadcasts it when its runtime size is under the broadcast threshold and
shuffles otherwise.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions.dates import as_date, years_before
from tickmart.functions.numeric import ieee_divide, round_cents_half_even

log = logging.getLogger(__name__)

DEFAULT_AS_OF = "2026-01-09"
HISTORY_YEARS = 5
VENDOR_PRICES = ["open", "high", "low", "close"]


VENDOR_FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]


def normalize_columns(feed: DataFrame) -> DataFrame:
    """A vendor frame in the long layout the extractor uses.

    Column names are lower-cased with spaces as underscores (``Adj Close``
    becomes ``adj_close``). A wide download, with one column per field and
    ticker named ``<Field>_<TICKER>`` next to a ``date`` column, is unpivoted
    to one row per (date, ticker); tickers keep their exact text.
    """
    names = [c.strip().lower().replace(" ", "_") for c in feed.columns]
    renamed = feed.toDF(*names)
    if "ticker" in names or "date" not in names:
        return renamed
    per_ticker: dict[str, dict[str, str]] = {}
    for original, lowered in zip(feed.columns, names):
        for field in sorted(VENDOR_FIELDS, key=len, reverse=True):
            if lowered.startswith(field + "_"):
                per_ticker.setdefault(original.strip()[len(field) + 1:], {})[field] = lowered
                break
    if not per_ticker:
        return renamed

    def value(ticker: str, field: str):
        kind = "bigint" if field == "volume" else "double"
        column = per_ticker[ticker].get(field)
        return (F.col(f"`{column}`") if column else F.lit(None)).cast(kind).alias(field)

    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(t).alias("ticker"), *[value(t, f) for f in VENDOR_FIELDS])
                for t in sorted(per_ticker)
            ]
        )
    )
    return renamed.select("date", rows.alias("r")).select("date", "r.*")


def with_calendar_day(feed: DataFrame) -> DataFrame:
    """The vendor's timestamp reduced to its calendar day (no zone involved)."""
    return feed.withColumn("date", F.to_date(F.col("date")))


def in_window(feed: DataFrame, as_of: str | dt.date, years: int) -> DataFrame:
    """Bars whose day lies from ``as_of`` minus ``years`` to ``as_of``, inclusive.

    The comparison is on the raw timestamp's day, written as a range on the
    timestamp so the Parquet scan can skip row groups.
    """
    start = years_before(as_of, years)
    end = F.date_add(F.lit(as_date(as_of)), 1)
    ts = F.col("date")
    return feed.where((ts >= start.cast("timestamp_ntz")) & (ts < end.cast("timestamp_ntz")))


def tracked(feed: DataFrame, listings: DataFrame) -> DataFrame:
    """Feed rows whose ticker equals a listings ticker exactly."""
    return feed.join(listings.select("ticker").distinct(), "ticker", "left_semi")


def select_history(
    feed: DataFrame,
    listings: DataFrame,
    as_of: str | dt.date = DEFAULT_AS_OF,
    years: int = HISTORY_YEARS,
) -> DataFrame:
    """The trailing ``years`` of bars of every tracked ticker, repeats kept.

    A tracked ticker without rows simply contributes none; see
    :func:`missing_symbols` for the list.
    """
    rows = tracked(in_window(feed, as_of, years), listings)
    return with_calendar_day(rows).select(
        "date", "ticker", "open", "high", "low", "close", "adj_close", "volume"
    )


def _adjusted() -> dict:
    factor = ieee_divide(F.col("adj_close"), F.col("close"))
    return {
        "open": F.col("open") * factor,
        "high": F.col("high") * factor,
        "low": F.col("low") * factor,
        "close": F.col("adj_close"),
    }


def adjust_prices(feed: DataFrame) -> DataFrame:
    """Split- and dividend-adjusted prices: scale by ``adj_close / close``.

    Open, high and low are multiplied by the factor, the close becomes
    ``adj_close``, and volume is unchanged. Float semantics throughout, so
    NaN in gives NaN out.
    """
    adjusted = _adjusted()
    return with_calendar_day(feed).select(
        "date", "ticker", *[adjusted[c].alias(c) for c in VENDOR_PRICES], "volume"
    )


def round_prices(adjusted: DataFrame) -> DataFrame:
    """The four prices rounded to cents as the landing files store them."""
    return adjusted.select(
        "date",
        "ticker",
        *[round_cents_half_even(F.col(c)).alias(c) for c in VENDOR_PRICES],
        "volume",
    )


def tag_company(feed: DataFrame, listings: DataFrame) -> DataFrame:
    """Each tracked ticker's bars with the listing's company name, unchanged."""
    names = listings.select("ticker", "company")
    return with_calendar_day(feed).join(names, "ticker").select(
        "date", "ticker", "open", "high", "low", "close", "adj_close", "volume", "company"
    )


def missing_symbols(
    feed: DataFrame,
    listings: DataFrame,
    as_of: str | dt.date = DEFAULT_AS_OF,
    years: int = HISTORY_YEARS,
) -> DataFrame:
    """Tracked tickers with no vendor row in the window (NaN rows count as rows).

    The feed side is reduced to its distinct tickers first, which aggregates
    partially inside each task, so the anti-join shuffles one row per ticker
    per task instead of every bar.
    """
    seen = in_window(feed, as_of, years).select("ticker").distinct()
    return listings.select("ticker", "company").join(seen, "ticker", "left_anti")


def extraction_summary(
    feed: DataFrame,
    listings: DataFrame,
    as_of: str | dt.date = DEFAULT_AS_OF,
    years: int = HISTORY_YEARS,
) -> DataFrame:
    """Per tracked ticker: bars fetched in the window, their span, and success."""
    stats = (
        with_calendar_day(in_window(feed, as_of, years))
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    return listings.select("ticker").join(stats, "ticker", "left").select(
        "ticker",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        "first_date",
        "last_date",
        (F.coalesce(F.col("rows"), F.lit(0)) > 0).alias("fetched"),
    )


def landing_path(ticker, run_date: str | dt.date):
    """``<ticker with . as _>_raw_<run date>.csv``."""
    return F.concat(
        F.replace(ticker, F.lit("."), F.lit("_")),
        F.lit(f"_raw_{as_date(run_date).isoformat()}.csv"),
    )


def extract_rows(
    feed: DataFrame,
    listings: DataFrame,
    run_date: str | dt.date = DEFAULT_AS_OF,
    years: int = HISTORY_YEARS,
) -> DataFrame:
    """The rows a run lands: adjusted, rounded, tagged, with their file path.

    One row per landed data line; untracked tickers are ignored and a
    tracked ticker without rows lands no file.
    """
    window = in_window(feed, run_date, years)
    tagged = window.join(listings.select("ticker", "company"), "ticker")
    adjusted = _adjusted()
    return tagged.select(
        landing_path(F.col("ticker"), run_date).alias("path"),
        F.to_date("date").alias("date"),
        "ticker",
        "company",
        *[round_cents_half_even(adjusted[c]).alias(c) for c in VENDOR_PRICES],
        "volume",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``vendor_bars`` and ``listings``, as of 2026-01-09.
# ---------------------------------------------------------------------------

_WINDOW_SQL = "CAST(date AS DATE) BETWEEN DATE '2021-01-09' AND DATE '2026-01-09'"

SELECT_HISTORY_SQL = f"""
SELECT CAST(date AS DATE) AS date, ticker, open, high, low, close, adj_close, volume
FROM vendor_bars WHERE {_WINDOW_SQL} AND ticker IN (SELECT ticker FROM listings)
"""

MISSING_SYMBOLS_SQL = f"""
SELECT ticker, company FROM listings
WHERE ticker NOT IN (SELECT ticker FROM vendor_bars WHERE {_WINDOW_SQL})
"""

EXTRACTION_SUMMARY_SQL = """
SELECT l.ticker, count(v.ticker) AS rows, min(CAST(v.date AS DATE)) AS first_date,
  max(CAST(v.date AS DATE)) AS last_date, count(v.ticker) > 0 AS fetched
FROM listings l LEFT JOIN vendor_bars v ON v.ticker = l.ticker
  AND CAST(v.date AS DATE) BETWEEN DATE '2021-01-09' AND DATE '2026-01-09'
GROUP BY l.ticker
"""

TAG_COMPANY_SQL = """
SELECT CAST(v.date AS DATE) AS date, v.ticker, v.open, v.high, v.low, v.close, v.adj_close, v.volume, l.company
FROM vendor_bars v JOIN listings l ON l.ticker = v.ticker
"""

ADJUST_PRICES_SQL = """
SELECT CAST(date AS DATE) AS date, ticker,
  open * (adj_close / close) AS open, high * (adj_close / close) AS high,
  low * (adj_close / close) AS low, adj_close AS close, volume
FROM vendor_bars
"""

ROUND_PRICES_SQL = f"""
SELECT date, ticker,
  round_even(open * 100, 0) / 100 AS open, round_even(high * 100, 0) / 100 AS high,
  round_even(low * 100, 0) / 100 AS low, round_even(close * 100, 0) / 100 AS close, volume
FROM ({ADJUST_PRICES_SQL})
"""

EXTRACT_TO_LANDING_SQL = """
SELECT replace(v.ticker, '.', '_') || '_raw_2026-01-09.csv' AS path, CAST(v.date AS DATE) AS date,
  v.ticker, l.company,
  round_even(v.open * (v.adj_close / v.close) * 100, 0) / 100 AS open,
  round_even(v.high * (v.adj_close / v.close) * 100, 0) / 100 AS high,
  round_even(v.low * (v.adj_close / v.close) * 100, 0) / 100 AS low,
  round_even(v.adj_close * 100, 0) / 100 AS close, v.volume
FROM vendor_bars v JOIN listings l ON l.ticker = v.ticker
WHERE CAST(v.date AS DATE) BETWEEN DATE '2021-01-09' AND DATE '2026-01-09'
"""
