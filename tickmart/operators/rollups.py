"""Rollups that dashboards read without touching the bars: the market cube and return bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions.dates import month_start
from tickmart.functions.numeric import PRICE, RETURN_PCT, exact_mean, percent_change
from tickmart.operators import restated, trends

BANDS = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# Items that a quantile sketch keeps; at this size ranks are off by less than half a percent.
SKETCH_ITEMS = 1024


def market_cube(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Mean monthly return and volume by exchange, sector and month, with every subtotal.

    The bars are first reduced to one row per symbol and month, and only those
    are grouped in the eight ways. Where ``all_...`` is true the row covers all
    values of that column; otherwise NULL stands for symbols without one.
    """
    close = F.struct("trade_date", "close_price")
    months = bars.groupBy("symbol", month_start(F.col("trade_date")).alias("month_start")).agg(
        F.min(close)["close_price"].alias("first"), F.max(close)["close_price"].alias("last"), F.sum("volume").alias("volume")
    )
    change = percent_change(F.col("last"), F.nullif(F.col("first"), F.lit(0).cast(PRICE)), 4).try_cast(RETURN_PCT)
    tagged = trends.with_listing(months.withColumn("change", change), listings, "exchange", "sector")
    cube = tagged.cube("exchange", "sector", "month_start").agg(
        *[(F.grouping(c) == 1).alias(name) for c, name in (("exchange", "all_exchanges"), ("sector", "all_sectors"), ("month_start", "all_months"))],
        F.count_distinct("symbol").alias("symbols"),
        exact_mean(F.col("change"), 4).cast(RETURN_PCT).alias("mean_return_pct"),
        F.sum("volume").cast("long").alias("total_volume"),
    )
    return cube.where("symbols > 0")


def return_summaries(bars: DataFrame) -> DataFrame:
    """``symbol, month_start, returns, sketch``: a mergeable summary of each symbol-month's daily returns in percent."""
    daily = bars.select("symbol", month_start(F.col("trade_date")).alias("month_start"), (trends.bar_return() * 100).alias("r")).where("r is not null")
    return daily.groupBy("symbol", "month_start").agg(F.count("*").alias("returns"), F.kll_sketch_agg_double("r", SKETCH_ITEMS).alias("sketch"))


def return_bands(summaries: DataFrame, listings: DataFrame) -> DataFrame:
    """Quantiles of the daily returns per sector and year, from the monthly summaries alone."""
    tagged = trends.with_listing(summaries, listings, "sector")
    merged = tagged.groupBy("sector", F.year("month_start").alias("year")).agg(
        F.sum("returns").alias("returns"), F.kll_merge_agg_double("sketch", SKETCH_ITEMS).alias("sketch")
    )
    bands = [F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in BANDS.items()]
    return merged.select("sector", "year", "returns", *bands)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the market tables, used by the tests.
# ---------------------------------------------------------------------------

MARKET_CUBE_SQL = f"""
WITH m AS (
  SELECT symbol, CAST(date_trunc('month', trade_date) AS DATE) AS month_start, sum(CAST(volume AS HUGEINT)) AS volume,
    CAST(arg_min(close_price, trade_date) * 10000 AS HUGEINT) AS f, CAST(arg_max(close_price, trade_date) * 10000 AS HUGEINT) AS l
  FROM ({restated.RESTATE_HISTORY_SQL}) GROUP BY 1, 2
), t AS (
  SELECT m.symbol, m.month_start, m.volume, x.exchange, x.sector,
    CAST(TRY_CAST(CAST(sign(l - f) * ((2 * abs(l - f) * 1000000 + f) // (2 * nullif(f, 0))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) * 10000 AS HUGEINT) AS r
  FROM m LEFT JOIN listings x ON x.ticker = m.symbol
), g AS (
  SELECT exchange, sector, month_start, grouping(exchange) = 1 AS all_exchanges, grouping(sector) = 1 AS all_sectors, grouping(month_start) = 1 AS all_months,
    count(DISTINCT symbol) AS symbols, sum(r) AS s, count(r) AS n, CAST(sum(volume) AS BIGINT) AS total_volume
  FROM t GROUP BY CUBE (exchange, sector, month_start)
)
SELECT exchange, sector, month_start, all_exchanges, all_sectors, all_months, symbols,
  CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * nullif(n, 0))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) AS mean_return_pct, total_volume
FROM g WHERE symbols > 0
"""

# The returns behind each band, in percent; a band is checked against their ranks.
BANDED_RETURNS_SQL = f"""
SELECT l.sector, year(r.trade_date) AS year, list(r.r * 100 ORDER BY r.r) AS returns
FROM ({trends.RETURNS_SQL}) r LEFT JOIN listings l ON l.ticker = r.symbol WHERE r.r IS NOT NULL GROUP BY 1, 2
"""
