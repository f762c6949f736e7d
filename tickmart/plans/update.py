"""Load landed files and bring the stored marts up to date by merging what changed."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.functions.dates import month_start
from tickmart.operators import diagnostics, incremental, loading, metrics
from tickmart.plans import load, transform
from tickmart.session import ensure_checkpoint_dir, new_work_dir
from tickmart.sources import tables
from tickmart.sources.warehouse import RawTable, Warehouse

COMPARED = ["daily_return_pct", "ma_7d", "ma_30d"]


@dataclass
class MartUpdate:
    """The effect per symbol, and the symbol-months refused for their several names."""

    effect: DataFrame
    refused: DataFrame


def _effect(new: DataFrame, daily: DataFrame, daily_before: DataFrame, refused: DataFrame, monthly_before: DataFrame) -> DataFrame:
    added = new.groupBy("symbol").agg(F.count("*").alias("bars_added"))
    before = daily_before.select(*schemas.KEY, F.struct(*COMPARED).alias("before"))
    after = daily.select(*schemas.KEY, F.struct(*COMPARED).alias("after"))
    moved = after.join(before, schemas.KEY).where(~F.col("after").eqNullSafe(F.col("before")))
    moved = moved.groupBy("symbol").agg(F.count("*").alias("daily_changed"))
    months = new.select("symbol", month_start(F.col("trade_date")).alias("month_start")).distinct()
    known = months.join(refused.select(*schemas.MONTH_KEY, F.lit(True).alias("refused")), schemas.MONTH_KEY, "left").join(
        monthly_before.select(*schemas.MONTH_KEY, F.lit(True).alias("there")), schemas.MONTH_KEY, "left"
    )
    per_symbol = known.groupBy("symbol").agg(
        F.count_if(F.col("refused").isNull() & F.col("there").isNull()).alias("months_added"),
        F.count_if(F.col("refused").isNull() & F.col("there").isNotNull()).alias("months_changed"),
        F.count("refused").alias("months_refused"),
    )
    joined = added.join(moved, "symbol", "left").join(per_symbol, "symbol")
    return joined.select(
        "symbol", "bars_added", F.coalesce("daily_changed", F.lit(0)).cast("long").alias("daily_changed"),
        "months_added", "months_changed", "months_refused",
    )


def update_marts_after_load(
    files: DataFrame,
    lines: DataFrame,
    raw: RawTable,
    warehouse: Warehouse,
    loaded_at: dt.datetime | str | None = None,
) -> MartUpdate:
    """Append new bars to the raw table and merge what they change into both marts.

    New are the bars that the daily mart lacks, so a run that broke off after
    its load is made up for by the next one. All changes are computed before a
    mart is touched: a zero divisor or a return too large for its column fails
    the job and leaves both as they were. A symbol-month with several company
    names keeps its earlier monthly row, if any. A second run changes nothing
    and reports no symbol.
    """
    ensure_checkpoint_dir(warehouse.spark)
    load.load_landing_to_raw(files, lines, raw, loaded_at)
    bars, daily, monthly = raw.read(), warehouse.read(transform.DAILY), warehouse.read(transform.MONTHLY)
    new = bars.join(daily.select(*schemas.KEY), schemas.KEY, "left_anti").select(*schemas.BAR_COLUMNS).checkpoint()
    dated = new.withColumn("month_start", month_start(F.col("trade_date")))
    touched = bars.withColumn("month_start", month_start(F.col("trade_date"))).join(
        dated.select(*schemas.MONTH_KEY).distinct(), schemas.MONTH_KEY, "left_semi"
    )
    refused = diagnostics.mid_month_renames(touched.drop("month_start")).checkpoint()
    changed_days = incremental.changed_daily_rows(bars, new).checkpoint()
    changed_months = incremental.changed_monthly_rows(bars, dated.join(refused, schemas.MONTH_KEY, "left_anti")).checkpoint()
    effect = _effect(new, changed_days, daily, refused, monthly).checkpoint()
    if not new.isEmpty():
        # The daily mart comes last, as it tells which bars are done with.
        transform.merge_monthly_rows(changed_months, warehouse, loaded_at)
        transform.merge_daily_rows(changed_days, warehouse, loaded_at)
    return MartUpdate(effect, refused)


def update_marts_after_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the landing inventory on top of ``price_history`` and its marts; the effect per symbol.

    The refused symbol-months are written as the warehouse's table ``refused_months``.
    """
    work = new_work_dir(spark, "update")
    raw = RawTable(spark, f"{work}/raw", [f"{root.rstrip('/')}/{schemas.PRICE_HISTORY}.parquet"])
    warehouse = Warehouse(spark, f"{work}/warehouse")
    transform.refresh_daily_mart(raw.read(), warehouse)
    transform.refresh_monthly_mart(warehouse, skip_renamed=True)
    done = update_marts_after_load(tables.landing_files(spark, root), tables.landing_lines(spark, root), raw, warehouse)
    warehouse.publish("refused_months", done.refused)
    return done.effect


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``landing_files``, ``landing_lines`` and
# ``price_history``, used by the tests.
# ---------------------------------------------------------------------------

UPDATE_MARTS_AFTER_LOAD_SQL = f"""
WITH n AS MATERIALIZED ({loading.NEW_BARS_SQL}), moved AS (
  SELECT a.symbol, count(*) AS daily_changed
  FROM ({diagnostics.COMBINED_METRICS_SQL}) a JOIN ({metrics.DAILY_METRICS_SQL}) b
    ON b.symbol = a.symbol AND b.trade_date = a.trade_date
  WHERE {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in COMPARED)} GROUP BY 1
), stored AS (
  SELECT symbol, date_trunc('month', trade_date) AS month, company_name FROM price_history
), every AS (
  SELECT * FROM stored UNION ALL SELECT symbol, date_trunc('month', trade_date), company_name FROM n
), months AS (
  SELECT symbol, month,
    (SELECT count(DISTINCT company_name) FROM every e WHERE e.symbol = t.symbol AND e.month = t.month) AS names,
    (SELECT count(DISTINCT company_name) FROM stored s WHERE s.symbol = t.symbol AND s.month = t.month) AS names_before
  FROM (SELECT DISTINCT symbol, date_trunc('month', trade_date) AS month FROM n) t
), m AS (
  SELECT symbol, count(*) FILTER (WHERE names = 1 AND names_before = 0) AS months_added,
    count(*) FILTER (WHERE names = 1 AND names_before = 1) AS months_changed,
    count(*) FILTER (WHERE names > 1) AS months_refused
  FROM months GROUP BY 1
)
SELECT n.symbol, count(*) AS bars_added, coalesce(any_value(moved.daily_changed), 0) AS daily_changed,
  any_value(months_added), any_value(months_changed), any_value(months_refused)
FROM n LEFT JOIN moved USING (symbol) JOIN m USING (symbol) GROUP BY 1
"""
