"""Splits and dividends, read from the vendor's price adjustments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Adjusted prices have single precision: smaller changes of the factor are noise.
NOISE = 1.0001
LEAST_SPLIT = 1.2


def corporate_actions(feed: DataFrame) -> DataFrame:
    """The days on which a ticker's adjustment factor changed, and why.

    The factor is the adjusted over the plain close. A jump is a split, with the
    new shares per old one as ``ratio``; a small rise is a dividend, with its
    ``amount`` per share. Bars without two finite prices above 0 tell nothing; of
    several on a day the one with the greatest prices counts.
    """
    finite = [(F.col(c) > 0) & (F.col(c) < float("inf")) for c in ("close", "adj_close")]
    daily = feed.where(finite[0] & finite[1]).groupBy("ticker", F.to_date("date").alias("day")).agg(F.max(F.struct("close", "adj_close")).alias("p"))
    w = Window.partitionBy("ticker").orderBy("day")
    factor = F.col("p.adj_close") / F.col("p.close")
    steps = daily.select("ticker", "day", factor.alias("factor"), F.lag("p.close").over(w).alias("before"), F.lag(factor).over(w).alias("was"))
    k = F.col("k")
    split, dividend = (k > LEAST_SPLIT) | (k < 1 / LEAST_SPLIT), k > 1
    found = steps.withColumn("k", F.col("factor") / F.col("was")).where((k > NOISE) | (k < 1 / NOISE))
    return found.select(
        "ticker",
        F.col("day").alias("action_date"),
        F.when(split, F.lit("split")).when(dividend, F.lit("dividend")).otherwise(F.lit("other")).alias("kind"),
        F.when(split, k).alias("ratio"),
        F.when(~split & dividend, (1 - 1 / k) * F.col("before")).alias("amount"),
    )


# Reference SQL (DuckDB) over ``vendor_bars``, used by the tests.
CORPORATE_ACTIONS_SQL = """
WITH d AS (
  SELECT ticker, CAST(date AS DATE) AS day, close, adj_close FROM vendor_bars
  WHERE isfinite(close) AND isfinite(adj_close) AND close > 0 AND adj_close > 0
  QUALIFY row_number() OVER (PARTITION BY ticker, CAST(date AS DATE) ORDER BY close DESC, adj_close DESC) = 1
), k AS (
  SELECT ticker, day, lag(close) OVER w AS before, adj_close / close / lag(adj_close / close) OVER w AS k
  FROM d WINDOW w AS (PARTITION BY ticker ORDER BY day)
)
SELECT ticker, day AS action_date, CASE WHEN k > 1.2 OR k < 1 / 1.2 THEN 'split' WHEN k > 1 THEN 'dividend' ELSE 'other' END AS kind,
  CASE WHEN k > 1.2 OR k < 1 / 1.2 THEN k END AS ratio,
  CASE WHEN k > 1 AND k <= 1.2 THEN (1 - 1 / k) * before END AS amount
FROM k WHERE k > 1.0001 OR k < 1 / 1.0001
"""
