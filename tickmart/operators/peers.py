"""Symbols whose daily returns move alike, by products of return matrices.

Every symbol is compared with every other, which no key can avoid. Symbols are
dealt into blocks, and a task compares two blocks at once: one matrix product
gives a figure for all their pairs. Only each symbol's best peers leave a task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart.operators import trends

# Each symbol's returns are sent to every block, so blocks are as large as a task's memory easily holds.
BLOCK_SYMBOLS = 1024


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Returns by symbol and day, less each symbol's mean, and where there is one."""
    days = np.unique(pc.list_flatten(rows["days"]).to_numpy())
    values, known = np.zeros((len(rows), len(days))), np.zeros((len(rows), len(days)))
    for i, (dates, returns) in enumerate(zip(rows["days"], rows["returns"], strict=True)):
        own = returns.values.to_numpy(zero_copy_only=False)
        at = np.searchsorted(days, dates.values.to_numpy())
        values[i, at], known[i, at] = own - own.mean(), 1
    return values, known


def correlations(a: np.ndarray, in_a: np.ndarray, b: np.ndarray, in_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pearson's coefficient of each row of ``a`` with each of ``b`` over the days both have, and how many these are.

    NaN where one side's returns are all equal on those days.
    """
    common = in_a @ in_b.T
    days = np.maximum(common, 1)
    sum_a, sum_b = a @ in_b.T, in_a @ b.T
    square_a, square_b = a**2 @ in_b.T, in_a @ (b**2).T
    spread_a, spread_b = square_a - sum_a**2 / days, square_b - sum_b**2 / days
    with np.errstate(invalid="ignore", divide="ignore"):
        found = (a @ b.T - sum_a * sum_b / days) / np.sqrt(spread_a * spread_b)
    # Rounding can leave a trace of spread where there is none: look at those pairs' returns themselves.
    found[common == 0] = np.nan
    for i, j in np.argwhere((common > 0) & ((spread_a <= 1e-9 * square_a) | (spread_b <= 1e-9 * square_b))):
        both = (in_a[i] > 0) & (in_b[j] > 0)
        if np.ptp(a[i, both]) == 0 or np.ptp(b[j, both]) == 0:
            found[i, j] = np.nan
    return np.clip(found, -1, 1), common.astype("i8")


def correlated_symbols(bars: DataFrame, n: int = 5, min_days: int = 60) -> DataFrame:
    """Each symbol's ``n`` peers with the highest correlation of daily returns.

    Pairs need ``min_days`` days on which both have a return. Peers are ranked by
    the coefficient to 6 places, then by name. A symbol's returns are one row, as
    long as its calendar.
    """
    daily = bars.select("symbol", F.unix_date("trade_date").alias("day"), trends.bar_return().alias("r")).where("r is not null")
    series = daily.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("day", "r"))).alias("s"))
    series = series.select("symbol", F.col("s.day").alias("days"), F.col("s.r").alias("returns")).where(F.size("days") >= min_days)
    blocks = max(1, math.ceil(bars.select("symbol").distinct().count() / BLOCK_SYMBOLS))
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    # A pair of blocks is named by the smaller, then the larger one.
    pairs = F.explode(F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda other: F.struct(F.least("own", other).alias("a"), F.greatest("own", other).alias("b"))))
    dealt = series.withColumn("own", own).select("*", pairs.alias("pair")).select("symbol", "days", "returns", "own", "pair.*")

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        home = rows["own"].to_numpy() == rows["a"][0].as_py()
        values, known = _matrix(rows)
        names = np.array(rows["symbol"].to_pylist(), object)
        same = rows["a"][0].as_py() == rows["b"][0].as_py()
        a, b = np.flatnonzero(home), np.flatnonzero(home if same else ~home)
        found, common = correlations(values[a], known[a], values[b], known[b])
        kept: list[tuple] = []
        for one, other, by, count in ((a, b, found, common), (b, a, found.T, common.T))[: 1 if same else 2]:
            order = np.argsort([x.encode() for x in names[other]]) if len(other) else np.empty(0, int)
            for i, row in enumerate(one):
                usable = order[(count[i, order] >= min_days) & ~np.isnan(by[i, order]) & (other[order] != row)]
                best = usable[np.argsort(-np.round(by[i, usable], 6), kind="stable")[:n]]
                kept += [(names[row], names[other[j]], float(by[i, j]), int(count[i, j])) for j in best]
        columns = list(zip(*kept, strict=True)) or [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.float64(), pa.int64()), strict=True)], ["symbol", "peer", "correlation", "common_days"])

    best = dealt.groupBy("a", "b").applyInArrow(compare, "symbol string, peer string, correlation double, common_days long")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("symbol").orderBy(F.round("correlation", 6).desc(), "peer")))
    return ranked.where(F.col("rank") <= n).select("symbol", "rank", "peer", "correlation", "common_days")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the market tables, used by the tests.
# ---------------------------------------------------------------------------

CORRELATED_SYMBOLS_SQL = f"""
WITH r AS MATERIALIZED (SELECT * FROM ({trends.RETURNS_SQL}) WHERE r IS NOT NULL), p AS (
  SELECT a.symbol, b.symbol AS peer, corr(a.r, b.r) AS correlation, count(*) AS common_days
  FROM r a JOIN r b ON a.trade_date = b.trade_date AND a.symbol <> b.symbol
  GROUP BY 1, 2 HAVING count(*) >= 60 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 6) DESC, peer) AS INTEGER) AS rank, peer, correlation, common_days
FROM p QUALIFY rank <= 5
"""
