"""Trend signals and sector rollups derived from the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart.functions.numeric import RETURN_PCT, exact_mean
from tickmart.operators import metrics


def ma_crossovers(daily: DataFrame, warmup: int = metrics.LONG_FRAME) -> DataFrame:
    """Bars where the 7-bar average crosses the 30-bar average.

    ``s`` is the sign of ``ma_7d - ma_30d``. From the first bar after the
    warm-up (bar 31) on, a bar is a crossover when its ``s`` is non-zero and
    differs from the last non-zero ``s`` among earlier bars numbered 30 or
    more: bullish upward, bearish downward. The running "last non-zero sign"
    is an unbounded-preceding ``last(..., ignorenulls)``, computed
    incrementally in the same partitioning and order as the averages.
    """
    w = metrics.by_symbol()
    staged = daily.select(
        "symbol",
        "trade_date",
        "ma_7d",
        "ma_30d",
        F.row_number().over(w).alias("bar"),
        F.signum(F.col("ma_7d") - F.col("ma_30d")).cast("int").alias("s"),
    )
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    eligible = F.when((F.col("bar") >= warmup) & (F.col("s") != 0), F.col("s"))
    marked = staged.withColumn("prev_s", F.last(eligible, ignorenulls=True).over(before))
    crossing = (
        (F.col("bar") >= warmup + 1)
        & (F.col("s") != 0)
        & F.col("prev_s").isNotNull()
        & (F.col("s") != F.col("prev_s"))
    )
    return marked.where(crossing).select(
        "symbol",
        "trade_date",
        F.when(F.col("s") == 1, F.lit("bullish")).otherwise(F.lit("bearish")).alias("direction"),
        "ma_7d",
        "ma_30d",
    )


def sector_rollup(monthly: DataFrame, listings: DataFrame) -> DataFrame:
    """Per (sector, month): symbols traded, mean monthly return, total volume.

    Sector comes from the listing whose ticker equals the symbol; symbols
    without one, or with a NULL sector, form the NULL group. A listing is one
    row per ticker and a monthly-mart row one per (symbol, month), so the
    symbol count is a plain row count. The listing side grows with the number
    of symbols, not bars; AQE broadcasts it when its runtime size is small.
    Prices are never averaged across symbols, only returns.
    """
    sectors = listings.select(F.col("ticker").alias("symbol"), "sector")
    tagged = monthly.select("symbol", "month_start", "monthly_return_pct", "total_volume").join(
        sectors, "symbol", "left"
    )
    return tagged.groupBy("sector", "month_start").agg(
        F.count(F.lit(1)).alias("symbol_count"),
        exact_mean(F.col("monthly_return_pct"), 4).cast(RETURN_PCT).alias("mean_monthly_return_pct"),
        F.sum("total_volume").cast("long").alias("total_volume"),
    )


SECTOR_ROLLUP_SQL = f"""
WITH m AS ({metrics.MONTHLY_AGGREGATES_SQL}),
t AS (
  SELECT l.sector, m.month_start, m.symbol, m.monthly_return_pct, m.total_volume
  FROM m LEFT JOIN listings l ON l.ticker = m.symbol
), g AS (
  SELECT sector, month_start, count(DISTINCT symbol) AS symbol_count,
    sum(CAST(monthly_return_pct * 10000 AS HUGEINT)) AS s, count(monthly_return_pct) AS n,
    CAST(sum(total_volume) AS BIGINT) AS total_volume
  FROM t GROUP BY 1, 2
)
SELECT sector, month_start, symbol_count,
  CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) AS mean_monthly_return_pct,
  total_volume
FROM g
"""

MA_CROSSOVERS_SQL = f"""
WITH d AS ({metrics.DAILY_METRICS_SQL}),
s AS (
  SELECT symbol, trade_date, ma_7d, ma_30d,
    row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS bar,
    CAST(sign(ma_7d - ma_30d) AS INTEGER) AS s
  FROM d
), p AS (
  SELECT *, last(CASE WHEN bar >= 30 AND s <> 0 THEN s END IGNORE NULLS) OVER (
    PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_s
  FROM s
)
SELECT symbol, trade_date, CASE WHEN s = 1 THEN 'bullish' ELSE 'bearish' END AS direction, ma_7d, ma_30d
FROM p WHERE bar >= 31 AND s <> 0 AND prev_s IS NOT NULL AND s <> prev_s
"""
