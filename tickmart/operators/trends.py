"""Trends over restated bars: exponential averages, falls and recoveries, sector indexes.

Each is a window over one symbol's or one sector's days, so bars are shuffled
once on their symbol, and per-sector figures are summed up before they move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart.functions.numeric import RETURN_PCT, percent_change
from tickmart.operators import metrics, restated

# Bars per block of an exponential average: its weights stay far from a double's limits.
BLOCK_BARS = 1024


def bar_return() -> Column:
    """The close's change since the symbol's previous bar, as a share; NULL on its first bar and after a zero close."""
    before = metrics.prev_close().cast("double")
    return F.col("close_price").cast("double") / F.nullif(before, F.lit(0.0)) - 1


def _exponential_average(bars: int) -> Column:
    """The mean in which each bar counts ``2 / (bars + 1)`` and all earlier ones the rest.

    It is a weighted sum of all closes so far. Within a block the sum runs on,
    with weights relative to the block's start; the totals of earlier blocks,
    faded by the bars since, are added to it.
    """
    share = 2 / (bars + 1)
    fade = 1 - share
    place, block = F.col("bar") % BLOCK_BARS, Window.partitionBy("symbol", "block").orderBy("trade_date")
    close = F.col("close_price").cast("double")
    part = F.when(F.col("bar") == 0, close).otherwise(close * share)
    return F.sum(part * F.pow(F.lit(fade), -place)).over(block) * F.pow(F.lit(fade), place)


def exponential_averages(bars: DataFrame, spans: tuple[int, ...] = (12, 26)) -> DataFrame:
    """Exponential means of each symbol's close, over its whole history, per bar.

    A symbol's first mean is its first close.
    """
    w = metrics.by_symbol()
    numbered = bars.select("symbol", "trade_date", "close_price", (F.row_number().over(w) - 1).alias("bar"))
    numbered = numbered.withColumn("block", F.floor(F.col("bar") / BLOCK_BARS))
    found = numbered.withColumns({f"within_{n}": _exponential_average(n) for n in spans})
    ends = F.col("bar") % BLOCK_BARS == BLOCK_BARS - 1
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    # One total for each earlier block of the symbol.
    found = found.withColumns({f"totals_{n}": F.collect_list(F.when(ends, F.col(f"within_{n}"))).over(before) for n in spans})

    def joined(n: int) -> Column:
        fade = 1 - 2 / (n + 1)
        earlier = F.aggregate(f"totals_{n}", F.lit(0.0), lambda so_far, total: so_far * F.lit(fade**BLOCK_BARS) + total)
        return F.col(f"within_{n}") + earlier * F.pow(F.lit(fade), F.col("bar") % BLOCK_BARS + 1)

    return found.select("symbol", "trade_date", "close_price", *[joined(n).alias(f"ema_{n}") for n in spans])


def fall_and_recovery(bars: DataFrame, min_fall_pct: int = 20) -> DataFrame:
    """Every fall of at least ``min_fall_pct`` percent from a high, and when the price was back.

    A bar at or above all earlier closes starts a new stretch; the lower bars
    behind it are the fall from it. ``recovery_date`` is the next stretch's
    start, NULL if the price isn't back yet.
    """
    w = metrics.by_symbol()
    before = F.max("close_price").over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = bars.select("symbol", "trade_date", "close_price", F.coalesce(F.col("close_price") < before, F.lit(False)).alias("down"))
    stretches = marked.withColumn("stretch", F.count_if(~F.col("down")).over(w))
    low = F.min(F.when(F.col("down"), F.struct("close_price", "trade_date")))
    falls = stretches.groupBy("symbol", "stretch").agg(
        F.min("trade_date").alias("peak_date"), F.max("close_price").alias("peak_close"), low.alias("low")
    )
    falls = falls.withColumn("recovery_date", F.lead("peak_date").over(Window.partitionBy("symbol").orderBy("stretch")))
    peak, deepest = F.col("peak_close"), F.col("low.close_price")
    deep = falls.where((peak > 0) & ((peak - deepest) * 100 >= peak * min_fall_pct))
    return deep.select(
        "symbol", "peak_date", "peak_close", F.col("low.trade_date").alias("low_date"), deepest.alias("low_close"), "recovery_date",
        F.negative(percent_change(deepest, peak, 4)).cast(RETURN_PCT).alias("fall_pct"),
    )


def with_listing(bars: DataFrame, listings: DataFrame, *columns: str) -> DataFrame:
    """Rows with what the listing of their symbol says; NULL without a listing."""
    return bars.join(listings.select(F.col("ticker").alias("symbol"), *columns), "symbol", "left")


def sector_index(bars: DataFrame, listings: DataFrame, base: float = 100.0) -> DataFrame:
    """One index per sector: each day it moves by the plain mean of its symbols' returns."""
    daily = with_listing(bars.select("symbol", "trade_date", bar_return().alias("r")).where("r is not null"), listings, "sector")
    means = daily.groupBy("sector", "trade_date").agg(F.count("*").alias("symbols"), F.avg("r").alias("mean"))
    level = F.lit(base) * F.product(1 + F.col("mean")).over(Window.partitionBy("sector").orderBy("trade_date"))
    return means.select("sector", "trade_date", "symbols", level.alias("index_level"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the market tables, used by the tests.
# ---------------------------------------------------------------------------

EXPONENTIAL_AVERAGES_SQL = f"""
WITH RECURSIVE b AS MATERIALIZED (
  SELECT symbol, trade_date, close_price, CAST(close_price AS DOUBLE) AS c, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS n
  FROM ({restated.RESTATE_HISTORY_SQL})
), e AS (
  SELECT symbol, trade_date, close_price, n, c AS a, c AS z FROM b WHERE n = 1
  UNION ALL
  SELECT b.symbol, b.trade_date, b.close_price, b.n, a + (c - a) * 2 / 13, z + (c - z) * 2 / 27
  FROM e JOIN b ON b.symbol = e.symbol AND b.n = e.n + 1
)
SELECT symbol, trade_date, close_price, a AS ema_12, z AS ema_26 FROM e
"""

FALL_AND_RECOVERY_SQL = f"""
WITH d AS (
  SELECT symbol, trade_date, close_price, coalesce(close_price < max(close_price) OVER w, false) AS down
  FROM ({restated.RESTATE_HISTORY_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), p AS MATERIALIZED (
  SELECT symbol, trade_date, close_price, lead(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS back FROM d WHERE NOT down
), f AS (
  SELECT p.symbol, p.trade_date AS peak_date, p.close_price AS peak_close, d.trade_date AS low_date, d.close_price AS low_close, p.back AS recovery_date
  FROM p JOIN d ON d.symbol = p.symbol AND d.down AND d.trade_date > p.trade_date AND (p.back IS NULL OR d.trade_date < p.back)
  QUALIFY row_number() OVER (PARTITION BY p.symbol, p.trade_date ORDER BY d.close_price, d.trade_date) = 1
), u AS (
  SELECT *, CAST(peak_close * 10000 AS HUGEINT) AS p, CAST((peak_close - low_close) * 10000 AS HUGEINT) AS fell FROM f WHERE peak_close > 0
)
SELECT symbol, peak_date, peak_close, low_date, low_close, recovery_date,
  CAST(CAST((2 * fell * 1000000 + p) // (2 * p) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) AS fall_pct
FROM u WHERE fell * 100 >= p * 20
"""

RETURNS_SQL = f"""
SELECT symbol, trade_date, CAST(close_price AS DOUBLE) / nullif(CAST(lag(close_price) OVER w AS DOUBLE), 0) - 1 AS r
FROM ({restated.RESTATE_HISTORY_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
"""

SECTOR_INDEX_SQL = f"""
WITH m AS (
  SELECT l.sector, r.trade_date, count(*) AS symbols, avg(r.r) AS mean
  FROM ({RETURNS_SQL}) r LEFT JOIN listings l ON l.ticker = r.symbol WHERE r.r IS NOT NULL GROUP BY 1, 2
)
SELECT sector, trade_date, symbols, 100 * product(1 + mean) OVER (PARTITION BY sector ORDER BY trade_date) AS index_level FROM m
"""
