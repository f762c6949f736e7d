"""Bars restated to the vendor's newest price adjustment, and reports on them.

Stored prices are never updated, so a split shows as a false jump. A symbol's
newest landed file has its trailing years as the vendor adjusts them now;
older bars follow by the ratio at the point where the two meet.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.functions.numeric import PRICE, RETURN_PCT, percent_change
from tickmart.operators import loading, metrics
from tickmart.session import stored


def newest_snapshot(rows: DataFrame, files: DataFrame) -> DataFrame:
    """``symbol, trade_date, snapshot``: the prices in each symbol's newest accepted file.

    Of files of one run date the one with the greatest path counts; of lines
    of one date the first.
    """
    seen = rows.select("symbol", "path").distinct().join(files.select("path", "run_date"), "path")
    newest = seen.groupBy("symbol").agg(F.max(F.struct("run_date", "path"))["path"].alias("path"))
    # One row per symbol, written beforehand: Spark knows its size and leaves the rows in place.
    own = rows.join(stored(newest, "newest-files"), ["symbol", "path"], "left_semi")
    first = F.min(F.struct("line_no", *schemas.PRICE_COLUMNS))
    return own.groupBy("symbol", "trade_date").agg(first.alias("snapshot"))


def _scaled(price: Column, by: Column, over: Column) -> Column:
    """``price * by / over`` to 4 places, half away from zero, in whole ten-thousandths."""
    price, by, over = ((c * F.lit(10_000)).cast("decimal(15,0)") for c in (price, by, over))
    product, twice = price * by, F.abs(over) * F.lit(2)
    units = F.call_function("div", F.abs(product) * F.lit(2) + F.abs(over), twice).cast("decimal(19,0)")
    sign = F.when((product < 0) != (over < 0), F.lit(-1)).otherwise(F.lit(1))
    return (units * sign * F.lit(Decimal("0.0001"))).cast(PRICE)


def restate_history(combined: DataFrame, rows: DataFrame, files: DataFrame) -> DataFrame:
    """All bars with prices as the vendor adjusts them now.

    ``combined`` is the raw table after a load of ``rows``, the rows of
    accepted files. A bar in its symbol's newest snapshot takes the prices
    from there. Earlier bars are scaled by snapshot close over stored close on
    the first shared date whose stored close isn't zero. Others stay as they
    are. ``restated`` tells whether a price changed.
    """
    joined = combined.select(*schemas.BAR_COLUMNS).join(newest_snapshot(rows, files), schemas.KEY, "left")
    whole = Window.partitionBy("symbol")
    there = F.col("snapshot").isNotNull()
    ratio = F.struct(F.col("snapshot.close_price").alias("by"), F.col("close_price").alias("over"))
    known = joined.select(
        "*",
        F.min(F.when(there, F.col("trade_date"))).over(whole).alias("first"),
        F.min_by(ratio, F.when(there & (F.col("close_price") != 0), F.col("trade_date"))).over(whole).alias("ratio"),
    )
    earlier = (F.col("trade_date") < F.col("first")) & F.col("ratio").isNotNull()
    prices = {
        c: F.when(there, F.col(f"snapshot.{c}")).when(earlier, _scaled(F.col(c), F.col("ratio.by"), F.col("ratio.over"))).otherwise(F.col(c))
        for c in schemas.PRICE_COLUMNS
    }
    changed = F.lit(False)
    for name, price in prices.items():
        changed = changed | (price != F.col(name))
    return known.select(*[prices.get(c, F.col(c)).alias(c) for c in schemas.BAR_COLUMNS], changed.alias("restated"))


def market_snapshot(bars: DataFrame) -> DataFrame:
    """Each symbol's newest close, its changes over several spans, and the 52-week range.

    A change is NULL without an earlier bar to compare with, from a zero
    close, or if it doesn't fit its column.
    """
    dated = bars.withColumn("last", F.max("trade_date").over(Window.partitionBy("symbol")))
    day, last = F.col("trade_date"), F.col("last")
    year_ago = F.add_months(last, -12)
    bases = {
        "change_1d_pct": day < last,
        "change_1m_pct": day <= F.add_months(last, -1),
        "change_1y_pct": day <= year_ago,
        "change_ytd_pct": day < F.trunc(last, "year"),
    }
    found = dated.groupBy("symbol").agg(
        F.max("trade_date").alias("last_date"),
        F.max_by("close_price", "trade_date").alias("close_price"),
        *[F.max_by("close_price", F.when(before, day)).alias(name) for name, before in bases.items()],
        F.max(F.when(day > year_ago, F.col("high_price"))).alias("high_52w"),
        F.min(F.when(day > year_ago, F.col("low_price"))).alias("low_52w"),
    )
    changes = [
        percent_change(F.col("close_price"), F.nullif(F.col(name), F.lit(0).cast(PRICE)), 4).try_cast(RETURN_PCT).alias(name) for name in bases
    ]
    return found.select("symbol", "last_date", "close_price", *changes, "high_52w", "low_52w")


def symbol_risk_report(bars: DataFrame, benchmark: str = "^GMX") -> DataFrame:
    """Per symbol: volatility, largest fall from a peak, and relation to the benchmark.

    Beta and correlation use the days on which both have a return, and are
    NULL if their divisor is zero. ``bars`` is read twice.
    """
    w = metrics.by_symbol()
    before = F.lag("close_price").over(w)
    change = (F.col("close_price") - before).cast("double") / F.nullif(before, F.lit(0).cast(PRICE)).cast("double") * 100
    peak = F.max("close_price").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    fall = F.when(peak > 0, (peak - F.col("close_price")).cast("double") / peak.cast("double") * 100)
    daily = bars.select("symbol", "trade_date", change.alias("r"), fall.alias("fall"))
    index = bars.where(F.col("symbol") == benchmark).select("trade_date", change.alias("b"))
    # One row per trading day, so its size is bounded by the calendar.
    joined = daily.join(F.broadcast(index), "trade_date", "left")
    figures = joined.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        F.stddev_pop("r").alias("volatility_pct"),
        F.coalesce(F.max("fall"), F.lit(0.0)).alias("max_drawdown_pct"),
        F.covar_pop("r", "b").alias("together"),
        F.stddev_pop(F.when(F.col("b").isNotNull(), F.col("r"))).alias("own"),
        F.stddev_pop(F.when(F.col("r").isNotNull(), F.col("b"))).alias("market"),
    )
    return figures.select(
        "symbol",
        "bars",
        "volatility_pct",
        "max_drawdown_pct",
        (F.col("together") / F.nullif(F.col("market") * F.col("market"), F.lit(0.0))).alias("beta"),
        (F.col("together") / F.nullif(F.col("own") * F.col("market"), F.lit(0.0))).alias("correlation"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``landing_files``, ``landing_lines`` and
# ``price_history``, used by the tests. Prices are whole ten-thousandths.
# ---------------------------------------------------------------------------

_UNITS_SQL = "CAST({} * 10000 AS HUGEINT)"


def _restated_sql(column: str) -> str:
    units, by, over = (_UNITS_SQL.format(c) for c in (f"c.{column}", "k.by", "k.over"))
    scaled = f"CAST(CAST((2 * {units} * {by} + {over}) // (2 * {over}) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(15,4))"
    return f"CASE WHEN s.line_no IS NOT NULL THEN s.{column} WHEN c.trade_date < f.first AND k.over IS NOT NULL THEN {scaled} ELSE c.{column} END AS {column}"


RESTATE_HISTORY_SQL = f"""
WITH u AS MATERIALIZED (
  SELECT u.*, f.run_date FROM ({loading.UNION_SNAPSHOTS_SQL}) u JOIN landing_files f USING (path)
), c AS MATERIALIZED (
  SELECT {", ".join(schemas.BAR_COLUMNS)} FROM price_history
  UNION ALL SELECT {", ".join(schemas.BAR_COLUMNS)} FROM ({loading.NEW_BARS_SQL})
), latest AS (
  SELECT symbol, path FROM (SELECT DISTINCT symbol, path, run_date FROM u)
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY run_date DESC, path DESC) = 1
), s AS MATERIALIZED (
  SELECT u.* FROM u JOIN latest USING (symbol, path)
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY line_no) = 1
), f AS (
  SELECT symbol, min(trade_date) AS first FROM s GROUP BY 1
), k AS (
  SELECT s.symbol, s.close_price AS by, c.close_price AS over
  FROM s JOIN c ON c.symbol = s.symbol AND c.trade_date = s.trade_date WHERE c.close_price <> 0
  QUALIFY row_number() OVER (PARTITION BY s.symbol ORDER BY s.trade_date) = 1
), r AS (
  SELECT c.symbol, c.trade_date, c.company_name, {", ".join(map(_restated_sql, schemas.PRICE_COLUMNS))}, c.volume,
    {", ".join(f"c.{p} AS old_{p}" for p in schemas.PRICE_COLUMNS)}
  FROM c LEFT JOIN s ON s.symbol = c.symbol AND s.trade_date = c.trade_date
  LEFT JOIN f ON f.symbol = c.symbol LEFT JOIN k ON k.symbol = c.symbol
)
SELECT {", ".join(schemas.BAR_COLUMNS)}, {" OR ".join(f"{p} <> old_{p}" for p in schemas.PRICE_COLUMNS)} AS restated FROM r
"""


def _change_sql(name: str, before: str) -> str:
    new, base = _UNITS_SQL.format("n.close_price"), _UNITS_SQL.format("b.close_price")
    units = f"sign({new} - {base}) * ((2 * abs({new} - {base}) * 1000000 + {base}) // (2 * {base}))"
    return (
        f"(SELECT TRY_CAST(CAST({units} AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) FROM r b "
        f"WHERE b.symbol = n.symbol AND b.trade_date = (SELECT max(x.trade_date) FROM r x WHERE x.symbol = n.symbol AND x.trade_date {before})) AS {name}"
    )


MARKET_SNAPSHOT_SQL = f"""
WITH r AS MATERIALIZED ({RESTATE_HISTORY_SQL}), n AS (
  SELECT symbol, trade_date, close_price FROM r QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) = 1
), y AS (
  SELECT r.symbol, max(r.high_price) AS high_52w, min(r.low_price) AS low_52w
  FROM r JOIN n ON n.symbol = r.symbol WHERE r.trade_date > n.trade_date - INTERVAL 1 YEAR GROUP BY 1
)
SELECT n.symbol, n.trade_date AS last_date, n.close_price,
  {_change_sql("change_1d_pct", "< n.trade_date")},
  {_change_sql("change_1m_pct", "<= n.trade_date - INTERVAL 1 MONTH")},
  {_change_sql("change_1y_pct", "<= n.trade_date - INTERVAL 1 YEAR")},
  {_change_sql("change_ytd_pct", "< date_trunc('year', n.trade_date)")},
  y.high_52w, y.low_52w
FROM n JOIN y USING (symbol)
"""

SYMBOL_RISK_REPORT_SQL = f"""
WITH p AS (
  SELECT symbol, trade_date, close_price, lag(close_price) OVER w AS before, max(close_price) OVER w AS peak
  FROM ({RESTATE_HISTORY_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), d AS (
  SELECT symbol, trade_date, CAST(close_price - before AS DOUBLE) / nullif(CAST(before AS DOUBLE), 0) * 100 AS r,
    CASE WHEN peak > 0 THEN CAST(peak - close_price AS DOUBLE) / CAST(peak AS DOUBLE) * 100 END AS fall
  FROM p
), g AS (
  SELECT d.symbol, count(*) AS bars, stddev_pop(d.r) AS volatility_pct, coalesce(max(d.fall), 0) AS max_drawdown_pct,
    covar_pop(d.r, b.r) AS together, stddev_pop(d.r) FILTER (WHERE b.r IS NOT NULL) AS own,
    stddev_pop(b.r) FILTER (WHERE d.r IS NOT NULL) AS market
  FROM d LEFT JOIN d b ON b.symbol = '^GMX' AND b.trade_date = d.trade_date GROUP BY 1
)
SELECT symbol, bars, volatility_pct, max_drawdown_pct, together / nullif(market * market, 0) AS beta,
  together / nullif(own * market, 0) AS correlation
FROM g
"""
