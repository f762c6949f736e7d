"""Daily and monthly bar metrics: returns, moving averages, volatility, marts.

Time counts in bars: "7-day" means a symbol's current bar and the six stored
before it, however far apart. Every per-bar metric is a window partitioned by
symbol and ordered by trade date, so the table is shuffled once on symbol and
each task sorts only its own symbols. (symbol, trade_date) is unique in the
raw table, so a symbol holds at most one bar per calendar day and no window
partition can grow beyond a symbol's calendar.

All arithmetic is on exact decimals with ANSI mode on: a zero previous close,
or a return too large for ``decimal(10,4)``, fails the job, as the database
column would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.functions.dates import month_start
from tickmart.functions.numeric import (
    PRICE,
    RETURN_PCT,
    VOLATILITY,
    exact_mean,
    percent_change,
    windowed_mean,
)
from tickmart.operators.sequence import with_serial_id

SHORT_FRAME = 7
LONG_FRAME = 30


def by_symbol() -> Window:
    return Window.partitionBy("symbol").orderBy("trade_date")


def trailing(n: int) -> Window:
    """The current bar and up to ``n - 1`` bars before it."""
    return by_symbol().rowsBetween(-(n - 1), Window.currentRow)


def run_timestamp(at: dt.datetime | str | None = None) -> Column:
    """One audit time for a whole run: given, or the query's local time."""
    if at is None:
        return F.localtimestamp()
    return F.lit(str(at)).cast("timestamp_ntz")


def prev_close(offset: int = 1) -> Column:
    return F.lag("close_price", offset).over(by_symbol())


def daily_return(scale: int = 4) -> Column:
    """Percent change against the symbol's previous bar; NULL on its first."""
    return percent_change(F.col("close_price"), prev_close(), scale)


def moving_average(n: int, scale: int = 4) -> Column:
    """Mean close over the current bar and up to ``n - 1`` before it."""
    return windowed_mean(F.col("close_price"), trailing(n), scale)


def rolling_volatility_expr(n: int = SHORT_FRAME, scale: int = 6) -> Column:
    """Population standard deviation of the close over ``n`` bars, of prices."""
    return F.round(F.stddev_pop("close_price").over(trailing(n)), scale)


def with_daily_metrics(bars: DataFrame) -> DataFrame:
    """Bars plus return, both averages and volatility, in one window pass."""
    return bars.select(
        *bars.columns,
        daily_return(4).cast(RETURN_PCT).alias("daily_return_pct"),
        moving_average(SHORT_FRAME).cast(PRICE).alias("ma_7d"),
        moving_average(LONG_FRAME).cast(PRICE).alias("ma_30d"),
        rolling_volatility_expr(SHORT_FRAME).cast(VOLATILITY).alias("volatility_7d"),
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Previous close and 4 dp percent change of every bar."""
    return bars.select(
        "symbol",
        "trade_date",
        "close_price",
        prev_close().alias("prev_close"),
        daily_return(4).cast(RETURN_PCT).alias("daily_return_pct"),
    )


def moving_averages(bars: DataFrame, short: int = SHORT_FRAME, long: int = LONG_FRAME) -> DataFrame:
    """Mean close over 7- and 30-bar trailing frames, 4 dp."""
    return bars.select(
        "symbol",
        "trade_date",
        "close_price",
        moving_average(short).cast(PRICE).alias("ma_7d"),
        moving_average(long).cast(PRICE).alias("ma_30d"),
    )


def rolling_volatility(bars: DataFrame, n: int = SHORT_FRAME) -> DataFrame:
    """Population standard deviation of the close over each 7-bar frame."""
    return bars.select(
        "symbol",
        "trade_date",
        rolling_volatility_expr(n).cast(VOLATILITY).alias("volatility_7d"),
    )


def daily_mart(
    bars: DataFrame,
    transformed_at: dt.datetime | str | None = None,
    fail_on_repeated_keys: bool = False,
) -> DataFrame:
    """Each bar with its four metrics, a serial id and the run's audit time.

    The id numbers bars 1, 2, ... in (symbol, trade_date) order, symbols
    compared bytewise; its per-symbol part comes from the same window as the
    metrics. With ``fail_on_repeated_keys`` a (symbol, trade_date) stored
    twice fails the job; the count runs in the same partitioning and sort as
    the metrics, so the check adds no shuffle.
    """
    metrics = with_daily_metrics(bars.select(*schemas.BAR_COLUMNS))
    if fail_on_repeated_keys:
        copies = F.count(F.lit(1)).over(Window.partitionBy("symbol", "trade_date"))
        repeated = F.when(copies > 1, F.raise_error(F.concat(
            F.lit("repeated key in the daily mart: "), F.col("symbol"), F.lit(" "),
            F.col("trade_date").cast("string"),
        )))
        metrics = metrics.withColumn("_repeated", repeated).where(F.col("_repeated").isNull()).drop("_repeated")
    numbered = with_serial_id(
        metrics, "symbol", ["trade_date"], position=F.row_number().over(by_symbol())
    )
    return numbered.select(
        F.col("id"),
        *[c for c in schemas.DAILY_MART_COLUMNS if c not in ("id", "transformed_at")],
        run_timestamp(transformed_at).alias("transformed_at"),
    )


def daily_mart_ids(bars: DataFrame) -> DataFrame:
    """Serial ids alone: the position of each bar in (symbol, date) order."""
    keys = bars.select("symbol", "trade_date")
    return with_serial_id(keys, "symbol", ["trade_date"]).select("symbol", "trade_date", "id")


def month_open_close(bars: DataFrame) -> DataFrame:
    """First and last close of each symbol-month (never ``open_price``).

    Grouped ``min_by``/``max_by`` aggregate partially before the shuffle and
    need no sort.
    """
    return (
        bars.groupBy("symbol", month_start(F.col("trade_date")).alias("month_start"))
        .agg(
            F.min_by("close_price", "trade_date").alias("month_open_price"),
            F.max_by("close_price", "trade_date").alias("month_close_price"),
        )
    )


def monthly_returns(bars: DataFrame) -> DataFrame:
    """In-month percent change from the first to the last close, 4 dp."""
    return month_open_close(bars).select(
        "symbol",
        "month_start",
        percent_change(F.col("month_close_price"), F.col("month_open_price"), 4)
        .cast(RETURN_PCT)
        .alias("monthly_return_pct"),
    )


def one_company_per_month(names: Column) -> Column:
    """Fails the job when a symbol-month carries more than one company name.

    ``names`` is the number of distinct names in the row's symbol-month.
    """
    return F.when(names > 1, F.raise_error(
        F.concat(
            F.lit("a symbol-month carries more than one company name: "),
            F.col("symbol"),
            F.lit(" "),
            F.col("month_start").cast("string"),
        )
    ))


def monthly_aggregates(daily: DataFrame) -> DataFrame:
    """One row per (symbol, month_start) with the monthly mart's values.

    The bars are aggregated by (symbol, month, company name): every buffer
    is fixed-width (decimals, dates, counts), so Spark runs a hash aggregate
    with partial aggregation before the shuffle. A symbol-month that comes
    out with two names (a rename inside the month) then fails the job; that
    check runs over the aggregated rows, about one per twenty bars.
    """
    grouped = daily.groupBy(
        "symbol", month_start(F.col("trade_date")).alias("month_start"), "company_name"
    ).agg(
        exact_mean(F.col("close_price"), 4).cast(PRICE).alias("avg_close_price"),
        F.min("close_price").alias("min_close_price"),
        F.max("close_price").alias("max_close_price"),
        F.min_by("close_price", "trade_date").alias("month_open_price"),
        F.max_by("close_price", "trade_date").alias("month_close_price"),
        F.sum("volume").cast("long").alias("total_volume"),
        F.count(F.lit(1)).cast("int").alias("trading_days"),
    )
    # Rows of the same symbol-month, counted in the symbol's month order (a
    # RANGE frame over the month): the same partitioning and order as the
    # serial ids that follow, so no extra shuffle.
    same_month = (
        Window.partitionBy("symbol").orderBy("month_start").rangeBetween(Window.currentRow, Window.currentRow)
    )
    names = F.count(F.lit(1)).over(same_month)
    checked = grouped.withColumn("_names", names).withColumn("_check", one_company_per_month(F.col("_names")))
    return checked.where(F.col("_check").isNull()).select(
        "month_start",
        "symbol",
        "company_name",
        "avg_close_price",
        "min_close_price",
        "max_close_price",
        "month_open_price",
        "month_close_price",
        percent_change(F.col("month_close_price"), F.col("month_open_price"), 4)
        .cast(RETURN_PCT)
        .alias("monthly_return_pct"),
        "total_volume",
        "trading_days",
    )


def monthly_mart(daily: DataFrame, transformed_at: dt.datetime | str | None = None) -> DataFrame:
    """Monthly mart over daily-mart bars, with serial ids in (symbol, month) order."""
    months = monthly_aggregates(daily)
    numbered = with_serial_id(months, "symbol", ["month_start"])
    return numbered.select(
        *[c for c in schemas.MONTHLY_MART_COLUMNS if c != "transformed_at"],
        run_timestamp(transformed_at).alias("transformed_at"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the table ``price_history``, used by the tests.
# Averages and ratios use integer arithmetic on ten-thousandths, because
# DuckDB's ``avg`` and ``/`` on decimals return doubles that misround ties.
# ---------------------------------------------------------------------------

def _sql_dec(units: str, scale: int, target: str) -> str:
    step = "0." + "0" * (scale - 1) + "1"
    return f"CAST(CAST({units} AS DECIMAL(38,0)) * {step} AS {target})"


def _sql_return(u: str, p: str, scale: int, target: str) -> str:
    k = 10 ** (scale + 2)
    units = f"(sign({u} - {p}) * ((2 * abs({u} - {p}) * {k} + {p}) // (2 * {p})))"
    return _sql_dec(units, scale, target)


def _sql_mean(s: str, n: str, scale: int, target: str) -> str:
    d = 10 ** (4 - scale)
    units = f"((2 * {s} + {d} * {n}) // (2 * {d} * {n}))"
    return _sql_dec(units, scale, target)


_SQL_W = "PARTITION BY symbol ORDER BY trade_date"

DAILY_METRICS_SQL = f"""
WITH b AS (
  SELECT * EXCLUDE (id), CAST(close_price * 10000 AS HUGEINT) AS u FROM price_history
), w AS (
  SELECT *,
    lag(u) OVER ({_SQL_W}) AS p,
    lag(close_price) OVER ({_SQL_W}) AS prev_close,
    sum(u) OVER ({_SQL_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
    count(*) OVER ({_SQL_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
    sum(u) OVER ({_SQL_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30,
    count(*) OVER ({_SQL_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n30,
    stddev_pop(close_price) OVER ({_SQL_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sd7,
    row_number() OVER (ORDER BY symbol, trade_date) AS id
  FROM b
)
SELECT id, symbol, trade_date, company_name, open_price, high_price, low_price,
  close_price, volume, prev_close,
  {_sql_return("u", "p", 4, "DECIMAL(10,4)")} AS daily_return_pct,
  {_sql_mean("s7", "n7", 4, "DECIMAL(15,4)")} AS ma_7d,
  {_sql_mean("s30", "n30", 4, "DECIMAL(15,4)")} AS ma_30d,
  CAST(round(sd7, 6) AS DECIMAL(15,6)) AS volatility_7d,
  {_sql_mean("s7", "n7", 2, "DECIMAL(15,2)")} AS ma_7d_cents,
  {_sql_mean("s30", "n30", 2, "DECIMAL(15,2)")} AS ma_30d_cents,
  {_sql_return("u", "p", 2, "DECIMAL(10,2)")} AS daily_return_cents
FROM w
"""

DAILY_MART_SQL = f"""
SELECT id, symbol, trade_date, company_name, open_price, high_price, low_price,
  close_price, volume, daily_return_pct, ma_7d, ma_30d, volatility_7d
FROM ({DAILY_METRICS_SQL})
"""

DAILY_RETURNS_SQL = f"""
SELECT symbol, trade_date, close_price, prev_close, daily_return_pct
FROM ({DAILY_METRICS_SQL})
"""

MOVING_AVERAGES_SQL = f"""
SELECT symbol, trade_date, close_price, ma_7d, ma_30d FROM ({DAILY_METRICS_SQL})
"""

ROLLING_VOLATILITY_SQL = f"""
SELECT symbol, trade_date, volatility_7d FROM ({DAILY_METRICS_SQL})
"""

DAILY_MART_IDS_SQL = """
SELECT symbol, trade_date, row_number() OVER (ORDER BY symbol, trade_date) AS id
FROM price_history
"""

MONTHLY_AGGREGATES_SQL = f"""
WITH g AS (
  SELECT symbol, CAST(date_trunc('month', trade_date) AS DATE) AS month_start,
    min(company_name) AS company_name,
    sum(CAST(close_price * 10000 AS HUGEINT)) AS s, count(*) AS n,
    min(close_price) AS min_close_price, max(close_price) AS max_close_price,
    arg_min(close_price, trade_date) AS month_open_price,
    arg_max(close_price, trade_date) AS month_close_price,
    CAST(sum(volume) AS BIGINT) AS total_volume
  FROM price_history GROUP BY 1, 2
)
SELECT month_start, symbol, company_name,
  {_sql_mean("s", "n", 4, "DECIMAL(15,4)")} AS avg_close_price,
  min_close_price, max_close_price, month_open_price, month_close_price,
  {_sql_return("CAST(month_close_price * 10000 AS HUGEINT)", "CAST(month_open_price * 10000 AS HUGEINT)", 4, "DECIMAL(10,4)")} AS monthly_return_pct,
  total_volume, CAST(n AS INTEGER) AS trading_days
FROM g
"""

MONTHLY_MART_SQL = f"""
SELECT row_number() OVER (ORDER BY symbol, month_start) AS id, *
FROM ({MONTHLY_AGGREGATES_SQL})
"""

MONTH_OPEN_CLOSE_SQL = f"""
SELECT symbol, month_start, month_open_price, month_close_price FROM ({MONTHLY_AGGREGATES_SQL})
"""

MONTHLY_RETURNS_SQL = f"""
SELECT symbol, month_start, monthly_return_pct FROM ({MONTHLY_AGGREGATES_SQL})
"""
