"""Which values and names of a bar held when: revisions, past reports, names in force.

Every lookup "as of a day" is a window over one symbol's or one bar's few
changes, or a join on the bar's key; no bar is set against every day or run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.operators import history, loading

VALUES = [*schemas.PRICE_COLUMNS, "volume"]


def bar_revisions(rows: DataFrame, files: DataFrame, stored: DataFrame) -> DataFrame:
    """Each version of a bar's prices and volume once, with the days on which it held.

    A stored bar was seen on the day it was loaded, a landed row on its file's
    run date. Of several sightings on one day the stored one counts, else the
    first by path and line. A revision lasts until the next day on which other
    values were seen; the latest one is open (``valid_to`` is NULL).
    """
    landed = rows.join(files.select("path", F.col("run_date").alias("day")), "path")
    seen = stored.withColumns({"day": F.to_date("ingested_at"), "path": F.lit(None).cast("string"), "line_no": F.lit(None).cast("int")})
    columns = ["day", *schemas.KEY, "path", "line_no", *VALUES]
    sightings = seen.select(*columns).union(landed.select(*columns))
    # All steps share one shuffle and one sort. A null path sorts before all others.
    in_order = Window.partitionBy(*schemas.KEY).orderBy("day", "path", "line_no", *VALUES)
    firsts = sightings.withColumn("day_before", F.lag(F.struct("day")).over(in_order)).where(~F.struct("day").eqNullSafe(F.col("day_before")))
    values = F.struct(*VALUES)
    starts = firsts.withColumn("before", F.lag(values).over(in_order)).where(~values.eqNullSafe(F.col("before")))
    until = F.date_sub(F.lead("day").over(in_order), 1)
    return starts.select(*schemas.KEY, F.col("day").alias("valid_from"), until.alias("valid_to"), *VALUES)


def bar_known_at_run(revisions: DataFrame, files: DataFrame) -> DataFrame:
    """Each symbol's newest bar as it was known at every run.

    A bar counts from the day it was first seen, but not before its own day. A
    symbol's newest bar changes only when a newer one starts to count, so the
    bar is found per change, and only then set out for the runs up to the next.
    """
    first_seen = revisions.groupBy(*schemas.KEY).agg(F.min("valid_from").alias("seen"))
    counts = first_seen.groupBy("symbol", F.greatest("seen", "trade_date").alias("since")).agg(F.max("trade_date").alias("trade_date"))
    by_day = Window.partitionBy("symbol").orderBy("since")
    earlier = F.max("trade_date").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    changes = counts.withColumn("earlier", earlier).where("earlier is null or trade_date > earlier")
    runs = files.agg(F.sort_array(F.collect_set("run_date"))).scalar()  # one array of days
    changes = changes.select("symbol", "trade_date", "since", F.lead("since").over(by_day).alias("next"), runs.alias("runs"))
    in_time = F.filter("runs", lambda run: (run >= F.col("since")) & (F.col("next").isNull() | (run < F.col("next"))))
    newest = changes.select(*schemas.KEY, F.explode(in_time).alias("run_date"))
    held = (F.col("valid_from") <= F.col("run_date")) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("run_date")))
    known = newest.join(revisions.select(*schemas.KEY, "valid_from", "valid_to", "close_price", "volume"), schemas.KEY).where(held)
    return known.select("run_date", *schemas.KEY, "close_price", "volume", F.date_diff("run_date", "trade_date").alias("days_old"))


def bars_with_name_in_force(bars: DataFrame, names: DataFrame) -> DataFrame:
    """Every bar under the company name that its symbol carried on its day.

    ``names`` has the periods of each name. A bar dated before the first period
    takes that period's name. Bars and periods of a symbol are ordered by day
    together, so each bar takes the last name before it in one pass.
    """
    begins = names.select("symbol", F.col("valid_from").alias("trade_date"), F.col("company_name").alias("name"))
    dated = bars.select(*schemas.BAR_COLUMNS, F.lit(True).alias("bar")).unionByName(begins.withColumn("bar", F.lit(False)), allowMissingColumns=True)
    by_day = Window.partitionBy("symbol").orderBy("trade_date", "bar")
    so_far = F.last("name", ignorenulls=True).over(by_day)
    first = F.first("name", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    named = dated.withColumn("in_force", F.coalesce(so_far, first)).where("bar")
    return named.select(*schemas.KEY, F.col("in_force").alias("company_name"), F.col("company_name").alias("loaded_name"), *VALUES)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``landing_files``, ``landing_lines`` and
# ``price_history``, used by the tests.
# ---------------------------------------------------------------------------

_VALUES_SQL = ", ".join(VALUES)

BAR_REVISIONS_SQL = f"""
WITH seen AS (
  SELECT symbol, trade_date, CAST(ingested_at AS DATE) AS day, 0 AS landed, '' AS path, 0 AS line_no, {_VALUES_SQL} FROM price_history
  UNION ALL
  SELECT symbol, trade_date, f.run_date, 1, path, line_no, {_VALUES_SQL}
  FROM ({loading.UNION_SNAPSHOTS_SQL}) u JOIN landing_files f USING (path)
), daily AS (
  SELECT *, row({_VALUES_SQL}) AS vals FROM seen
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date, day ORDER BY landed, path, line_no) = 1
), starts AS (
  SELECT * FROM daily QUALIFY vals IS DISTINCT FROM lag(vals) OVER (PARTITION BY symbol, trade_date ORDER BY day)
)
SELECT symbol, trade_date, day AS valid_from,
  CAST(lead(day) OVER (PARTITION BY symbol, trade_date ORDER BY day) - INTERVAL 1 DAY AS DATE) AS valid_to, {_VALUES_SQL}
FROM starts
"""

BAR_KNOWN_AT_RUN_SQL = f"""
SELECT run_date, symbol, trade_date, close_price, volume, CAST(run_date - trade_date AS INTEGER) AS days_old
FROM ({BAR_REVISIONS_SQL}) v JOIN (SELECT DISTINCT run_date FROM landing_files) r
  ON v.valid_from <= run_date AND (v.valid_to IS NULL OR v.valid_to >= run_date) AND trade_date <= run_date
QUALIFY row_number() OVER (PARTITION BY run_date, symbol ORDER BY trade_date DESC) = 1
"""

BARS_WITH_NAME_IN_FORCE_SQL = f"""
WITH names AS MATERIALIZED ({history.COMPANY_NAME_HISTORY_SQL}), bars AS (
  SELECT {", ".join(schemas.BAR_COLUMNS)} FROM price_history
  UNION ALL SELECT {", ".join(schemas.BAR_COLUMNS)} FROM ({loading.NEW_BARS_SQL})
), firsts AS (
  SELECT symbol, min(valid_from) AS first, arg_min(company_name, valid_from) AS name FROM names GROUP BY 1
)
SELECT b.symbol, b.trade_date, coalesce(n.company_name, f.name) AS company_name, b.company_name AS loaded_name, {", ".join("b." + c for c in VALUES)}
FROM bars b JOIN firsts f USING (symbol)
LEFT JOIN names n ON n.symbol = b.symbol AND b.trade_date >= n.valid_from AND (n.valid_to IS NULL OR b.trade_date <= n.valid_to)
"""
