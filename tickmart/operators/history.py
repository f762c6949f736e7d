"""What landed and stored bars tell over time: company names, missed runs, gaps.

Every landed row is reduced to one row per symbol and day before anything is
ordered, so an index that many feeds land costs no more than other symbols
after the shuffle, and a window covers one symbol's calendar at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart.operators import loading


def company_name_history(rows: DataFrame, files: DataFrame, stored: DataFrame) -> DataFrame:
    """The periods for which each symbol carried a company name.

    A stored bar tells the name on the day it was loaded, a landed row
    (``rows`` of accepted files) the name on its file's run date; of several
    names on one day the bytewise greatest counts. A period lasts until the
    next name is seen; the latest one is open (``valid_to`` is NULL).
    """
    landed = rows.groupBy("path", "symbol").agg(F.max("company_name").alias("company_name"))
    landed = landed.join(files.select("path", F.col("run_date").alias("day")), "path")
    seen = stored.select("symbol", F.to_date("ingested_at").alias("day"), "company_name").unionByName(landed.drop("path"))
    daily = seen.groupBy("symbol", "day").agg(F.max("company_name").alias("company_name"))
    by_day = Window.partitionBy("symbol").orderBy("day")
    starts = daily.withColumn("before", F.lag("company_name").over(by_day)).where(~F.col("company_name").eqNullSafe(F.col("before")))
    return starts.select(
        "symbol", "company_name", F.col("day").alias("valid_from"), F.date_sub(F.lead("day").over(by_day), 1).alias("valid_to")
    )


def feed_freshness(listings: DataFrame, files: DataFrame, status: DataFrame, rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Per tracked ticker: its last good run, the runs missed since, and its newest bar.

    ``status`` is the verdict on each listed file, ``rows`` the rows of
    accepted ones. A run is good for a ticker if it landed an accepted file
    with data lines. ``rejected`` counts the files refused in missed runs.
    """
    stem = F.regexp_extract("path", r"([^/]*)_raw_[^/]*\z", 1).alias("stem")
    per_run = (
        status.join(files.select("path", "run_date"), "path")
        .groupBy(stem, "run_date")
        .agg(F.bool_or(F.col("accepted") & (F.col("lines") > 0)).alias("good"), F.count_if(~F.col("accepted")).alias("rejected"))
    )
    last_run = F.max(F.when(F.col("good"), F.col("run_date"))).over(Window.partitionBy("stem"))
    missed = F.col("last_run").isNull() | (F.col("run_date") > F.col("last_run"))
    per_stem = (
        per_run.withColumn("last_run", last_run)
        .groupBy("stem")
        .agg(F.first("last_run").alias("last_run"), F.sum(F.when(missed, F.col("rejected"))).alias("rejected"))
    )
    # Stored keys stay as they are, so any landed day is stored now or after the next load.
    keys = stored.select("symbol", "trade_date").unionByName(rows.select("symbol", "trade_date"))
    newest = keys.groupBy(F.col("symbol").alias("ticker")).agg(F.max("trade_date").alias("last_bar"))
    runs = files.agg(F.collect_set("run_date")).scalar()  # one array of days
    return (
        listings.select("ticker", F.replace("ticker", F.lit("."), F.lit("_")).alias("stem"))
        .join(per_stem, "stem", "left")
        .join(newest, "ticker", "left")
        .withColumn("runs", runs)
        .select(
            "ticker",
            "last_run",
            F.size(F.filter("runs", lambda day: F.col("last_run").isNull() | (day > F.col("last_run")))).cast("long").alias("runs_missed"),
            F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
            "last_bar",
        )
    )


def history_gaps(feed: DataFrame, listings: DataFrame, rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Runs of trading days that only the store or only the vendor has.

    Within the span that both cover, days that neither has don't break a run.
    ``landed`` counts the missing days that the next load fills.
    """

    def days(of: DataFrame, symbol: str, day: str, side: str) -> DataFrame:
        return of.select(F.col(symbol).alias("symbol"), F.to_date(day).alias("day"), *[F.lit(s == side).alias(s) for s in ("store", "vendor", "landed")])

    every = days(stored, "symbol", "trade_date", "store").unionByName(days(feed, "ticker", "date", "vendor")).unionByName(days(rows, "symbol", "trade_date", "landed"))
    per_day = every.groupBy("symbol", "day").agg(*[F.bool_or(s).alias(s) for s in ("store", "vendor", "landed")])
    per_day = per_day.where("store or vendor").join(listings.select(F.col("ticker").alias("symbol")), "symbol", "left_semi")
    whole = Window.partitionBy("symbol")
    ends = [f(F.when(F.col(side), F.col("day"))).over(whole) for side in ("store", "vendor") for f in (F.min, F.max)]
    spans = per_day.withColumns(dict(zip(("store_from", "store_to", "vendor_from", "vendor_to"), ends, strict=True)))
    shared = spans.where("day >= store_from and day >= vendor_from and day <= store_to and day <= vendor_to")
    by_day = whole.orderBy("day")
    lacks = F.when(~F.col("store"), F.lit("store")).when(~F.col("vendor"), F.lit("vendor")).otherwise(F.lit("none"))
    marked = shared.withColumn("missing_from", lacks)
    turns = (F.col("missing_from") != F.lag("missing_from", 1, "").over(by_day)).cast("int")
    runs = marked.withColumn("turn", turns).withColumn("run", F.sum("turn").over(by_day))
    return (
        runs.where("missing_from != 'none'")
        .groupBy("symbol", "missing_from", "run")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.count("*").alias("days"),
            F.count_if(F.col("landed") & ~F.col("store")).alias("landed"),
        )
        .drop("run")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the market tables, used by the tests.
# ---------------------------------------------------------------------------

COMPANY_NAME_HISTORY_SQL = f"""
WITH seen AS (
  SELECT symbol, CAST(ingested_at AS DATE) AS day, company_name FROM price_history
  UNION ALL
  SELECT u.symbol, f.run_date, u.company_name FROM ({loading.UNION_SNAPSHOTS_SQL}) u JOIN landing_files f USING (path)
), daily AS (
  SELECT symbol, day, max(company_name) AS company_name FROM seen GROUP BY 1, 2
), marked AS (
  SELECT *, company_name IS DISTINCT FROM lag(company_name) OVER (PARTITION BY symbol ORDER BY day) AS fresh FROM daily
)
SELECT symbol, company_name, day AS valid_from,
  CAST(lead(day) OVER (PARTITION BY symbol ORDER BY day) - INTERVAL 1 DAY AS DATE) AS valid_to
FROM marked WHERE fresh
"""

FEED_FRESHNESS_SQL = f"""
WITH landed AS (
  SELECT regexp_extract(path, '([^/]*)_raw_[^/]*$', 1) AS stem, f.run_date, s.accepted, s.lines
  FROM ({loading.FILE_STATUS_SQL}) s JOIN landing_files f USING (path)
), good AS (
  SELECT l.ticker, max(d.run_date) AS last_run
  FROM listings l LEFT JOIN landed d ON d.stem = replace(l.ticker, '.', '_') AND d.accepted AND d.lines > 0
  GROUP BY 1
)
SELECT g.ticker, g.last_run,
  (SELECT count(DISTINCT r.run_date) FROM landing_files r WHERE g.last_run IS NULL OR r.run_date > g.last_run) AS runs_missed,
  (SELECT count(*) FROM landed d WHERE d.stem = replace(g.ticker, '.', '_') AND NOT d.accepted
    AND (g.last_run IS NULL OR d.run_date > g.last_run)) AS rejected,
  n.last_bar
FROM good g LEFT JOIN (
  SELECT symbol, max(trade_date) AS last_bar FROM (
    SELECT symbol, trade_date FROM price_history UNION ALL SELECT symbol, trade_date FROM ({loading.NEW_BARS_SQL})
  ) GROUP BY 1
) n ON n.symbol = g.ticker
"""

HISTORY_GAPS_SQL = f"""
WITH s AS (
  SELECT DISTINCT symbol, trade_date AS day FROM price_history WHERE symbol IN (SELECT ticker FROM listings)
), v AS (
  SELECT DISTINCT ticker AS symbol, CAST(date AS DATE) AS day FROM vendor_bars WHERE ticker IN (SELECT ticker FROM listings)
), span AS (
  SELECT symbol, greatest(a.lo, b.lo) AS lo, least(a.hi, b.hi) AS hi
  FROM (SELECT symbol, min(day) AS lo, max(day) AS hi FROM s GROUP BY 1) a
  JOIN (SELECT symbol, min(day) AS lo, max(day) AS hi FROM v GROUP BY 1) b USING (symbol)
), d AS (
  SELECT symbol, day, CASE WHEN s.day IS NULL THEN 'store' WHEN v.day IS NULL THEN 'vendor' ELSE 'none' END AS missing_from
  FROM s FULL JOIN v USING (symbol, day) JOIN span USING (symbol) WHERE day BETWEEN lo AND hi
), i AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY day)
    - row_number() OVER (PARTITION BY symbol, missing_from ORDER BY day) AS island FROM d
)
SELECT i.symbol, missing_from, min(day) AS first_date, max(day) AS last_date, count(*) AS days, count(n.symbol) AS landed
FROM i LEFT JOIN ({loading.NEW_BARS_SQL}) n ON n.symbol = i.symbol AND n.trade_date = i.day
WHERE missing_from <> 'none' GROUP BY i.symbol, missing_from, island
"""
