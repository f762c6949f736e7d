"""The weekday batch run: extract, load, daily mart, monthly mart, checks.

Each stage runs only if the one before it succeeded; the run returns one row
per stage with its status and output count. Every stage is idempotent, so a
rerun with the same arguments after a failure leaves the same tables:
landing files are rewritten in place, the load appends only keys not yet
stored, and the marts are rebuilt in full.

The landing area is an inventory of earlier files (``files``/``lines``
DataFrames) plus the folder this run writes to; a path written by this run
replaces the same path in the inventory.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.operators import quality
from tickmart.plans import extract, load, transform
from tickmart.session import new_work_dir
from tickmart.sources import landing, tables, vendor
from tickmart.sources.warehouse import RawTable, Warehouse

log = logging.getLogger(__name__)

STAGES = ["extract", "load", "daily_mart", "monthly_mart", "checks"]
RUN_SUBDIR = "landing/latest"


def landing_inventory(
    spark: SparkSession, base: str, files: DataFrame | None, lines: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Earlier inventory plus the files found under ``base/landing``, newest wins."""
    known = files is not None and lines is not None
    try:
        scanned_files, scanned_lines = landing.scan_landing_folder(spark, base)
    except AnalysisException as error:
        # Nothing was ever landed here: the earlier inventory is all there is.
        if known and error.getCondition() == "PATH_NOT_FOUND":
            return files, lines
        raise
    if not known:
        return scanned_files, scanned_lines
    replaced = scanned_files.select("path")
    old_files = files.select(*scanned_files.columns).join(replaced, "path", "left_anti")
    old_lines = lines.select(*scanned_lines.columns).join(replaced, "path", "left_anti")
    return old_files.unionByName(scanned_files), old_lines.unionByName(scanned_lines)


def daily_batch_run(
    feed: DataFrame,
    listings: DataFrame,
    raw: RawTable,
    warehouse: Warehouse,
    landing_base: str,
    run_date: str | dt.date = vendor.DEFAULT_AS_OF,
    inventory_files: DataFrame | None = None,
    inventory_lines: DataFrame | None = None,
    loaded_at: dt.datetime | str | None = None,
) -> DataFrame:
    """Run the five stages in order; one row per stage (status, rows_out)."""
    spark = feed.sparkSession
    results: dict[str, tuple[str, int | None]] = {}
    landing_base = landing_base.rstrip("/")

    def stage_extract() -> int:
        out = extract.extract_to_landing(feed, listings, f"{landing_base}/{RUN_SUBDIR}", run_date)
        log.info("tracked tickers without vendor rows: %d", out.missing.count())
        return out.files.count()

    def stage_load() -> int:
        files, lines = landing_inventory(spark, landing_base, inventory_files, inventory_lines)
        result = load.load_landing_to_raw(files, lines, raw, loaded_at)
        quality.verify_raw(raw.read())
        return int(result.stats.agg(F.coalesce(F.sum("inserted"), F.lit(0))).collect()[0][0])

    def stage_daily() -> int:
        return transform.refresh_daily_mart(raw.read(), warehouse)

    def stage_monthly() -> int:
        return transform.refresh_monthly_mart(warehouse)

    def stage_checks() -> int:
        report = transform.check_marts(raw.read(), warehouse)
        return int(report.where(F.col("check") == "all_checks").collect()[0]["observed"])

    steps = {
        "extract": stage_extract,
        "load": stage_load,
        "daily_mart": stage_daily,
        "monthly_mart": stage_monthly,
        "checks": stage_checks,
    }
    failed = False
    for name in STAGES:
        if failed:
            results[name] = ("skipped", None)
            continue
        try:
            results[name] = ("ok", steps[name]())
        except Exception:
            log.exception("stage %s failed", name)
            results[name] = ("failed", None)
            failed = True
    return spark.createDataFrame(
        [(name, *results[name]) for name in STAGES],
        "stage string, status string, rows_out bigint",
    )


def daily_batch_run_job(spark: SparkSession, root: str) -> DataFrame:
    """The 2026-01-09 run over a data folder, writing into a fresh work folder.

    The raw table starts as ``price_history``; the landing area is the
    landing inventory plus the files this run lands under ``landing/latest``.
    """
    work = new_work_dir(spark, "batch")
    raw = RawTable(
        spark,
        append_path=f"{work}/raw",
        base_paths=[f"{root.rstrip('/')}/{schemas.PRICE_HISTORY}.parquet"],
    )
    return daily_batch_run(
        tables.vendor_bars(spark, root),
        tables.listings(spark, root),
        raw,
        Warehouse(spark, f"{work}/warehouse"),
        landing_base=f"{work}/landing-root",
        inventory_files=tables.landing_files(spark, root),
        inventory_lines=tables.landing_lines(spark, root),
    )
