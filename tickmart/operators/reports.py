"""Ad-hoc reports over the raw table and the marts.

Summaries are grouped aggregates (partial aggregation before the shuffle).
"Newest bar per symbol" is a rank filter, which Spark plans as a top-1 inside
each task before the shuffle. Top-n reports end in ``orderBy(...).limit(n)``,
which Spark runs as a per-partition top-n followed by a merge of n rows per
partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.functions.dates import as_date, month_start
from tickmart.functions.numeric import (
    CENTS,
    RETURN_CENTS,
    RETURN_PCT,
    exact_mean,
    percent_change,
)
from tickmart.operators import metrics

DEFAULT_SYMBOL = "^GMX"


def filter_symbol(bars: DataFrame, symbol: str) -> DataFrame:
    """Exact, case-sensitive symbol match; pushed into the Parquet scan."""
    return bars.where(F.col("symbol") == F.lit(symbol))


def price_range(
    bars: DataFrame,
    symbol: str = DEFAULT_SYMBOL,
    start: str | dt.date = "2025-01-01",
    end: str | dt.date = "2025-12-31",
) -> DataFrame:
    """One symbol's bars over an inclusive date range (both filters pushed down)."""
    return filter_symbol(bars, symbol).where(
        F.col("trade_date").between(F.lit(as_date(start)), F.lit(as_date(end)))
    ).select(*schemas.BAR_COLUMNS)


def symbol_summary(bars: DataFrame) -> DataFrame:
    """Per (symbol, company): bar count, date span, mean/min/max close to cents."""
    return (
        bars.groupBy("symbol", "company_name")
        .agg(
            F.count(F.lit(1)).alias("total_days"),
            F.min("trade_date").alias("earliest_date"),
            F.max("trade_date").alias("latest_date"),
            exact_mean(F.col("close_price"), 2).cast(CENTS).alias("avg_close"),
            F.round(F.min("close_price"), 2).cast(CENTS).alias("min_close"),
            F.round(F.max("close_price"), 2).cast(CENTS).alias("max_close"),
        )
        .orderBy("symbol", "company_name")
    )


def symbol_coverage(bars: DataFrame) -> DataFrame:
    """Per (symbol, company): row count and date span."""
    return (
        bars.groupBy("symbol", "company_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("trade_date").alias("earliest"),
            F.max("trade_date").alias("latest"),
        )
        .orderBy("symbol", "company_name")
    )


def latest_price(bars: DataFrame) -> DataFrame:
    """Each symbol's newest bar: company, date, close and volume.

    A rank filter (``row_number() == 1``) is planned as a per-partition
    top-1 before the shuffle and again after it, so each task ships at most
    one row per symbol instead of every bar.
    """
    newest = Window.partitionBy("symbol").orderBy(F.col("trade_date").desc())
    ranked = bars.select(
        "symbol", "company_name", "trade_date", "close_price", "volume",
        F.row_number().over(newest).alias("_rank"),
    )
    return ranked.where(F.col("_rank") == 1).drop("_rank").orderBy("symbol")


def _newest_first(df: DataFrame, n: int) -> DataFrame:
    return df.orderBy(F.col("trade_date").desc()).limit(n)


def latest_bars(bars: DataFrame, symbol: str = DEFAULT_SYMBOL, n: int = 3) -> DataFrame:
    """One symbol's newest ``n`` bars with open, high, low, close and volume."""
    return _newest_first(
        filter_symbol(bars, symbol).select(
            "trade_date", "symbol", "open_price", "high_price", "low_price", "close_price", "volume"
        ),
        n,
    )


def daily_preview(bars: DataFrame, symbol: str = DEFAULT_SYMBOL, n: int = 5) -> DataFrame:
    """One symbol's newest ``n`` daily-mart rows with close and the four metrics.

    The symbol filter is pushed into the scan. The newest ``n + 29`` bars hold
    every frame the newest ``n`` need (a 30-bar average, a 7-bar volatility,
    the previous close), so they are taken with a distributed top-k and the
    window runs over them alone, however long the symbol's history.
    """
    extra = metrics.LONG_FRAME - 1
    recent = _newest_first(filter_symbol(bars, symbol).select(*schemas.BAR_COLUMNS), n + extra)
    daily = metrics.with_daily_metrics(recent)
    return _newest_first(
        daily.select(
            "trade_date",
            "symbol",
            "close_price",
            "daily_return_pct",
            "ma_7d",
            "ma_30d",
            "volatility_7d",
        ),
        n,
    )


def _head_by_symbol_newest(bars: DataFrame, n: int) -> DataFrame:
    """The first ``n`` bars by symbol, then newest date, as a small frame."""
    return bars.orderBy(F.col("symbol"), F.col("trade_date").desc()).limit(n)


def recent_returns(bars: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` rows by symbol then newest date: previous close and 4 dp return.

    In (symbol, date descending) order a bar's previous bar is the next row
    of the same symbol, so the top ``n + 1`` rows hold every previous close
    the first ``n`` need. The window then runs over ``n + 1`` rows instead of
    the whole table; it gives the same rows as a full-history window.
    """
    head = _head_by_symbol_newest(bars.select("symbol", "trade_date", "close_price"), n + 1)
    with_prev = head.select(
        "trade_date",
        "symbol",
        "close_price",
        metrics.prev_close().alias("prev_close"),
    )
    return (
        with_prev.select(
            "trade_date",
            "symbol",
            "close_price",
            "prev_close",
            percent_change(F.col("close_price"), F.col("prev_close"), 4)
            .cast(RETURN_PCT)
            .alias("daily_return_pct"),
        )
        .orderBy(F.col("symbol"), F.col("trade_date").desc())
        .limit(n)
    )


def recent_moving_averages(bars: DataFrame, n: int = 30) -> DataFrame:
    """First ``n`` rows by symbol then newest date: close and 7/30-bar means to cents.

    The means are rounded once, from the exact value. As in
    :func:`recent_returns`, the top ``n + 29`` rows hold every frame needed.
    """
    extra = metrics.LONG_FRAME - 1
    head = _head_by_symbol_newest(bars.select("symbol", "trade_date", "close_price"), n + extra)
    return (
        head.select(
            "trade_date",
            "symbol",
            "close_price",
            metrics.moving_average(metrics.SHORT_FRAME, 2).cast(CENTS).alias("ma_7d"),
            metrics.moving_average(metrics.LONG_FRAME, 2).cast(CENTS).alias("ma_30d"),
        )
        .orderBy(F.col("symbol"), F.col("trade_date").desc())
        .limit(n)
    )


def monthly_summary(bars: DataFrame) -> DataFrame:
    """Per (symbol, month): mean, lowest and highest close to cents; total volume."""
    return bars.groupBy("symbol", month_start(F.col("trade_date")).alias("month")).agg(
        exact_mean(F.col("close_price"), 2).cast(CENTS).alias("avg_close"),
        F.round(F.min("close_price"), 2).cast(CENTS).alias("month_low"),
        F.round(F.max("close_price"), 2).cast(CENTS).alias("month_high"),
        F.sum("volume").cast("long").alias("total_volume"),
    )


def recent_months(bars: DataFrame, n: int = 24) -> DataFrame:
    """First ``n`` monthly-summary rows by symbol, then newest month."""
    return monthly_summary(bars).orderBy(F.col("symbol"), F.col("month").desc()).limit(n)


def best_days(bars: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest single-day gains, ranked on the return to cents.

    NULL returns rank last; ties go to the smaller symbol, then the earlier date.
    """
    returns = bars.select(
        "symbol",
        "trade_date",
        "close_price",
        metrics.daily_return(2).cast(RETURN_CENTS).alias("daily_return_pct"),
    )
    return returns.orderBy(
        F.col("daily_return_pct").desc_nulls_last(), F.col("symbol"), F.col("trade_date")
    ).limit(n)


def monthly_preview(monthly: DataFrame, n: int = 12) -> DataFrame:
    """The newest ``n`` monthly-mart rows, by month descending then symbol."""
    return (
        monthly.select(
            "month_start",
            "symbol",
            "avg_close_price",
            "month_open_price",
            "month_close_price",
            "monthly_return_pct",
            "trading_days",
        )
        .orderBy(F.col("month_start").desc(), F.col("symbol"))
        .limit(n)
    )


def table_counts(bars: DataFrame) -> DataFrame:
    """Rows in the raw table, the daily mart (one per bar) and the monthly mart.

    One pass: bars are counted per symbol-month, and the monthly mart has one
    row per such group.
    """
    per_month = bars.groupBy("symbol", month_start(F.col("trade_date")).alias("m")).agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = per_month.agg(F.sum("n").cast("long").alias("bars"), F.count(F.lit(1)).alias("months"))
    return totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("raw").alias("table_name"), F.coalesce("bars", F.lit(0)).cast("long").alias("row_count")),
                F.struct(F.lit("daily_mart").alias("table_name"), F.coalesce("bars", F.lit(0)).cast("long").alias("row_count")),
                F.struct(F.lit("monthly_mart").alias("table_name"), F.col("months").cast("long").alias("row_count")),
            )
        ).alias("t")
    ).select("t.table_name", "t.row_count")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``price_history``, used by the tests.
# ---------------------------------------------------------------------------

_U = "CAST(close_price * 10000 AS HUGEINT)"


def _cents_mean(s: str, n: str) -> str:
    return f"CAST(CAST(((2 * {s} + 100 * {n}) // (200 * {n})) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(15,2))"


SYMBOL_SUMMARY_SQL = f"""
SELECT symbol, company_name, count(*) AS total_days,
  min(trade_date) AS earliest_date, max(trade_date) AS latest_date,
  {_cents_mean(f"sum({_U})", "count(*)")} AS avg_close,
  CAST(round(min(close_price), 2) AS DECIMAL(15,2)) AS min_close,
  CAST(round(max(close_price), 2) AS DECIMAL(15,2)) AS max_close
FROM price_history GROUP BY symbol, company_name
"""

SYMBOL_COVERAGE_SQL = """
SELECT symbol, company_name, count(*) AS rows, min(trade_date) AS earliest, max(trade_date) AS latest
FROM price_history GROUP BY symbol, company_name
"""

LATEST_PRICE_SQL = """
SELECT symbol, company_name, trade_date, close_price, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS rn FROM price_history
) WHERE rn = 1
"""

MONTHLY_SUMMARY_SQL = f"""
SELECT symbol, CAST(date_trunc('month', trade_date) AS DATE) AS month,
  {_cents_mean(f"sum({_U})", "count(*)")} AS avg_close,
  CAST(round(min(close_price), 2) AS DECIMAL(15,2)) AS month_low,
  CAST(round(max(close_price), 2) AS DECIMAL(15,2)) AS month_high,
  CAST(sum(volume) AS BIGINT) AS total_volume
FROM price_history GROUP BY 1, 2
"""

RECENT_MONTHS_SQL = f"""
SELECT * FROM ({MONTHLY_SUMMARY_SQL}) ORDER BY symbol, month DESC LIMIT 24
"""

RECENT_RETURNS_SQL = f"""
SELECT trade_date, symbol, close_price, prev_close, daily_return_pct
FROM ({metrics.DAILY_METRICS_SQL}) ORDER BY symbol, trade_date DESC LIMIT 20
"""

RECENT_MOVING_AVERAGES_SQL = f"""
SELECT trade_date, symbol, close_price, ma_7d_cents AS ma_7d, ma_30d_cents AS ma_30d
FROM ({metrics.DAILY_METRICS_SQL}) ORDER BY symbol, trade_date DESC LIMIT 30
"""

BEST_DAYS_SQL = f"""
SELECT symbol, trade_date, close_price, daily_return_cents AS daily_return_pct
FROM ({metrics.DAILY_METRICS_SQL})
ORDER BY daily_return_cents DESC NULLS LAST, symbol, trade_date LIMIT 10
"""

LATEST_BARS_SQL = """
SELECT trade_date, symbol, open_price, high_price, low_price, close_price, volume
FROM price_history WHERE symbol = '^GMX' ORDER BY trade_date DESC LIMIT 3
"""

DAILY_PREVIEW_SQL = f"""
SELECT trade_date, symbol, close_price, daily_return_pct, ma_7d, ma_30d, volatility_7d
FROM ({metrics.DAILY_METRICS_SQL}) WHERE symbol = '^GMX' ORDER BY trade_date DESC LIMIT 5
"""

MONTHLY_PREVIEW_SQL = f"""
SELECT month_start, symbol, avg_close_price, month_open_price, month_close_price,
  monthly_return_pct, trading_days
FROM ({metrics.MONTHLY_AGGREGATES_SQL}) ORDER BY month_start DESC, symbol LIMIT 12
"""

PRICE_RANGE_SQL = """
SELECT symbol, trade_date, company_name, open_price, high_price, low_price, close_price, volume
FROM price_history
WHERE symbol = '^GMX' AND trade_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
"""

TABLE_COUNTS_SQL = """
SELECT 'raw' AS table_name, count(*) AS row_count FROM price_history
UNION ALL SELECT 'daily_mart', count(*) FROM price_history
UNION ALL SELECT 'monthly_mart', count(*) FROM (
  SELECT DISTINCT symbol, date_trunc('month', trade_date) FROM price_history)
"""
