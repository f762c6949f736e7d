"""Extract stage: vendor download to one landing CSV per tracked ticker.

One lazy plan for every symbol: window the feed to the trailing years,
keep tracked tickers, adjust and round the prices, attach the company, then
write one file per ticker for the run date. A rerun for the same run date
replaces that date's files only, by an empty one if a ticker has no rows any
more; earlier run dates stay. What was fetched for
each tracked ticker is kept as a table of its own.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.session import ensure_checkpoint_dir, new_work_dir
from tickmart.sources import csvfiles, tables, vendor

log = logging.getLogger(__name__)

WRITTEN_COLUMNS = ["path", "ticker", "data_lines", "header", "first_line"]
ROW_COLUMNS = ["path", "date", "ticker", "company", "open", "high", "low", "close", "volume"]


@dataclass
class ExtractResult:
    rows: DataFrame
    files: DataFrame
    report: DataFrame
    missing: DataFrame


def write_landing_csv(rows: DataFrame, dest: str) -> DataFrame:
    """Write extracted rows as headed CSV files under ``dest``; return per-file rows.

    The writes run once: the per-file summary is checkpointed to the
    session's reliable checkpoint folder as it is produced.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    summary = csvfiles.write_files(csvfiles.landing_line(rows), dest)
    return summary.checkpoint(eager=True)


def extract_to_landing(
    feed: DataFrame,
    listings: DataFrame,
    dest: str,
    run_date: str | dt.date = vendor.DEFAULT_AS_OF,
    years: int = vendor.HISTORY_YEARS,
    report_path: str | None = None,
) -> ExtractResult:
    """Land the run date's files and report what was written and what is missing.

    The report (bars and date span of each tracked ticker, and whether it had
    any) is written to ``report_path``, which must not exist yet, or to a fresh
    folder of the checkpoint folder.
    """
    spark = feed.sparkSession
    feed = vendor.normalize_columns(feed)
    rows = vendor.extract_rows(feed, listings, run_date, years)
    files = write_landing_csv(rows, dest)
    blanked = csvfiles.blank_files(files, dest, f"*_raw_{run_date}.csv")
    report_path = report_path or new_work_dir(spark, "extract-report")
    vendor.extraction_summary(feed, listings, run_date, years).write.parquet(report_path)
    report = spark.read.parquet(report_path)
    missing = listings.select("ticker", "company").join(report.where("NOT fetched"), "ticker", "left_semi")
    totals = files.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("data_lines").alias("rows"),
        F.min("first_date").alias("first"),
        F.max("last_date").alias("last"),
    ).collect()[0]
    log.info(
        "extract %s: %s files, %s old ones emptied, %s rows, %s to %s; by ticker: %s",
        run_date, totals["files"], blanked, totals["rows"], totals["first"], totals["last"], report_path,
    )
    return ExtractResult(rows=rows.select(*ROW_COLUMNS), files=files, report=report, missing=missing)


# -- jobs over a data folder ----------------------------------------------------------


def write_landing_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the 2026-01-09 extract in a fresh folder; one row per file written."""
    rows = vendor.extract_rows(tables.vendor_bars(spark, root), tables.listings(spark, root))
    dest = new_work_dir(spark, "landing")
    return write_landing_csv(rows, dest).select(*WRITTEN_COLUMNS)


def extract_to_landing_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the extract for 2026-01-09 into a fresh folder; one row per landed line."""
    dest = new_work_dir(spark, "landing")
    result = extract_to_landing(tables.vendor_bars(spark, root), tables.listings(spark, root), dest)
    return result.rows
