"""Named jobs over a market data folder, each a function of (spark, root).

``root`` is a folder holding the tables as ``<root>/<table>.parquet``
(``price_history``, ``vendor_bars``, ``listings``, ``landing_files``,
``landing_lines``). Each job returns a lazy DataFrame; jobs that write (marts,
landing files, the raw table) do their writing under a fresh folder in the
session's shared checkpoint folder unless given an explicit location, and
return what they wrote or a summary of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmart import schemas
from tickmart.operators import (
    actions,
    diagnostics,
    history,
    loading,
    metrics,
    peers,
    quality,
    reports,
    restated,
    revisions,
    rollups,
    signals,
    trends,
)
from tickmart.session import ensure_checkpoint_dir, new_work_dir
from tickmart.sources import landing, tables, vendor

# -- raw table: metrics -------------------------------------------------------


def daily_mart(spark: SparkSession, root: str) -> DataFrame:
    """Each stored bar with return, 7/30-bar averages, 7-bar volatility and id."""
    return metrics.daily_mart(tables.price_history(spark, root))


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Previous close and 4 dp percent change of every stored bar."""
    return metrics.daily_returns(tables.price_history(spark, root))


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """7- and 30-bar mean close of every stored bar, 4 dp."""
    return metrics.moving_averages(tables.price_history(spark, root))


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """7-bar population standard deviation of the close, 6 dp."""
    return metrics.rolling_volatility(tables.price_history(spark, root))


def daily_mart_ids(spark: SparkSession, root: str) -> DataFrame:
    """The daily mart's serial ids: each bar's position in (symbol, date) order."""
    return metrics.daily_mart_ids(tables.price_history(spark, root))


def monthly_mart(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol-month: mean/min/max close, first/last close, return, volume, days."""
    return metrics.monthly_mart(tables.price_history(spark, root))


def month_open_close(spark: SparkSession, root: str) -> DataFrame:
    """First and last close of each symbol-month."""
    return metrics.month_open_close(tables.price_history(spark, root))


def monthly_returns(spark: SparkSession, root: str) -> DataFrame:
    """In-month percent change from first to last close, 4 dp."""
    return metrics.monthly_returns(tables.price_history(spark, root))


def ma_crossovers(spark: SparkSession, root: str) -> DataFrame:
    """Bars where the 7-bar average crosses the 30-bar average, with direction."""
    bars = tables.price_history(spark, root)
    return signals.ma_crossovers(metrics.with_daily_metrics(bars))


def sector_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per sector and month: symbols traded, mean monthly return, total volume."""
    months = metrics.monthly_aggregates(tables.price_history(spark, root))
    return signals.sector_rollup(months, tables.listings(spark, root))


# -- raw table: reports ---------------------------------------------------------


def symbol_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and company: bar count, date span, mean/min/max close to cents."""
    return reports.symbol_summary(tables.price_history(spark, root))


def symbol_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and company: row count and date span."""
    return reports.symbol_coverage(tables.price_history(spark, root))


def latest_price(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's newest bar with its close and volume."""
    return reports.latest_price(tables.price_history(spark, root))


def latest_bars(spark: SparkSession, root: str) -> DataFrame:
    """The newest three bars of one symbol (default the benchmark index)."""
    return reports.latest_bars(tables.price_history(spark, root))


def daily_preview(spark: SparkSession, root: str) -> DataFrame:
    """The newest five daily-mart rows of one symbol."""
    return reports.daily_preview(tables.price_history(spark, root))


def monthly_preview(spark: SparkSession, root: str) -> DataFrame:
    """The newest twelve monthly-mart rows, month descending then symbol."""
    months = metrics.monthly_aggregates(tables.price_history(spark, root))
    return reports.monthly_preview(months)


def recent_returns(spark: SparkSession, root: str) -> DataFrame:
    """First 20 rows by symbol then newest date, with previous close and return."""
    return reports.recent_returns(tables.price_history(spark, root))


def recent_moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """First 30 rows by symbol then newest date, with both averages to cents."""
    return reports.recent_moving_averages(tables.price_history(spark, root))


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and month: mean, lowest and highest close to cents, total volume."""
    return reports.monthly_summary(tables.price_history(spark, root))


def recent_months(spark: SparkSession, root: str) -> DataFrame:
    """First 24 monthly-summary rows by symbol then newest month."""
    return reports.recent_months(tables.price_history(spark, root))


def best_days(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest single-day gains, ranked on the return to cents."""
    return reports.best_days(tables.price_history(spark, root))


def price_range(spark: SparkSession, root: str) -> DataFrame:
    """One symbol's bars over an inclusive date range (default 2025)."""
    return reports.price_range(tables.price_history(spark, root))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows in the raw table, the daily mart and the monthly mart."""
    return reports.table_counts(tables.price_history(spark, root))


# -- quality checks -----------------------------------------------------------------


def _marts(spark: SparkSession, root: str):
    bars = tables.price_history(spark, root)
    daily = metrics.with_daily_metrics(bars.select(*schemas.BAR_COLUMNS))
    monthly = metrics.monthly_aggregates(bars)
    return bars, daily, monthly


def check_raw_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows missing a date, symbol or close; expects none."""
    return quality.check_raw_nulls(tables.price_history(spark, root))


def check_raw_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Raw keys stored more than once; expects none."""
    return quality.check_raw_duplicates(tables.price_history(spark, root))


def check_row_parity(spark: SparkSession, root: str) -> DataFrame:
    """The daily mart has exactly one row per raw row."""
    bars, daily, _ = _marts(spark, root)
    return quality.check_row_parity(bars, daily)


def check_null_dates(spark: SparkSession, root: str) -> DataFrame:
    """Daily-mart rows without a trade date; expects none."""
    _, daily, _ = _marts(spark, root)
    return quality.check_null_dates(daily)


def check_null_closes(spark: SparkSession, root: str) -> DataFrame:
    """Daily-mart rows without a close; expects none."""
    _, daily, _ = _marts(spark, root)
    return quality.check_null_closes(daily)


def check_null_returns(spark: SparkSession, root: str) -> DataFrame:
    """NULL returns against the number of symbols (totals only)."""
    bars, daily, _ = _marts(spark, root)
    return quality.check_null_returns(bars, daily)


def check_month_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct months in the monthly mart; informational."""
    _, _, monthly = _marts(spark, root)
    return quality.check_month_coverage(monthly)


def check_mart_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Daily-mart keys that occur more than once; expects none."""
    _, daily, _ = _marts(spark, root)
    return quality.check_mart_duplicates(daily)


def raw_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Post-load checks of the raw table: rows, nulls, duplicate keys.

    Also logs them, with the newest bars of one symbol and how many symbols
    the coverage report lists; nothing fails.
    """
    return quality.verify_raw(tables.price_history(spark, root)).checks


def mart_quality_report(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """The six mart checks and a verdict row; logs the verdict.

    With ``strict`` a failed check fails the job.
    """
    report = quality.mart_quality_report(*_marts(spark, root))
    rows = report.collect()
    quality.log_verdict(rows, strict=strict)
    return spark.createDataFrame(rows, schema=report.schema)


# -- vendor extraction ------------------------------------------------------------------


def select_history(spark: SparkSession, root: str) -> DataFrame:
    """The trailing five years of vendor bars of every tracked ticker."""
    return vendor.select_history(tables.vendor_bars(spark, root), tables.listings(spark, root))


def adjust_prices(spark: SparkSession, root: str) -> DataFrame:
    """Split- and dividend-adjusted prices of every vendor bar."""
    return vendor.adjust_prices(tables.vendor_bars(spark, root))


def round_prices(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted vendor prices rounded to cents as the landing files store them."""
    return vendor.round_prices(vendor.adjust_prices(tables.vendor_bars(spark, root)))


def tag_company(spark: SparkSession, root: str) -> DataFrame:
    """Vendor bars of tracked tickers with the listing's company name."""
    return vendor.tag_company(tables.vendor_bars(spark, root), tables.listings(spark, root))


def missing_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Tracked tickers without vendor bars in the five-year window."""
    return vendor.missing_symbols(tables.vendor_bars(spark, root), tables.listings(spark, root))


def extraction_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per tracked ticker: bars fetched, their span, and success."""
    return vendor.extraction_summary(tables.vendor_bars(spark, root), tables.listings(spark, root))


# -- landing files and loading ------------------------------------------------------


def _landing(spark: SparkSession, root: str):
    return tables.landing_files(spark, root), tables.landing_lines(spark, root)


def list_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files the loader picks up, in load-priority (path) order."""
    return landing.list_landing_files(tables.landing_files(spark, root))


def validate_landing_headers(spark: SparkSession, root: str) -> DataFrame:
    """Landed files whose header lacks required names, and which."""
    return landing.validate_landing_headers(tables.landing_files(spark, root))


def read_landing_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every landed data line as named text fields, bound by header name."""
    files, lines = _landing(spark, root)
    return landing.read_landing_csv(files, lines).drop("header_complete")


def to_raw_schema(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines typed into raw-table columns."""
    return loading.to_raw_schema(*_landing(spark, root))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines that break a raw-table rule, with the rules broken."""
    return loading.check_constraints(*_landing(spark, root))


def reject_bad_files(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file accepted or rejected whole, with the reason."""
    return loading.reject_bad_files(*_landing(spark, root))


def union_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of all accepted landed files."""
    return loading.accepted_rows(*_landing(spark, root))


def first_write_wins(spark: SparkSession, root: str) -> DataFrame:
    """One landed row per key: the earliest file, then line."""
    return loading.first_write_wins(loading.accepted_rows(*_landing(spark, root)))


def _new_bars(spark: SparkSession, root: str, checked: DataFrame | None = None) -> DataFrame:
    """New bars from landed lines, or from lines already parsed and staged."""
    if checked is None:
        checked = loading.checked_lines(*_landing(spark, root))
    accepted = loading.without_bad_files(checked)
    return loading.first_write_wins(loading.rows_of_new_bars(accepted, tables.price_history(spark, root)))


def new_bars(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars whose key is not stored yet: what a load appends."""
    return _new_bars(spark, root)


def load_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-file counts; the verdicts and the new bars share one parse of the lines.

    The parsed and checked lines are read twice (for the verdicts and for the
    winners), so they are staged once in the reliable checkpoint folder.
    """
    files, lines = _landing(spark, root)
    checked = loading.checked_lines(files, lines)
    status = loading.file_status(files, lines, checked=checked)
    return loading.load_stats(status, _new_bars(spark, root, checked))


def late_bars(spark: SparkSession, root: str) -> DataFrame:
    """New bars dated before their symbol's newest stored bar."""
    return diagnostics.late_bars(_new_bars(spark, root), tables.price_history(spark, root))


def snapshot_price_drift(spark: SparkSession, root: str) -> DataFrame:
    """Landed closes that differ from the kept close of their key."""
    rows = loading.accepted_rows(*_landing(spark, root))
    winners = loading.first_write_wins(rows)
    return diagnostics.snapshot_price_drift(rows, winners, tables.price_history(spark, root))


def bars_after_load(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The raw table as a load would leave it, and the bars the load adds.

    The new bars are staged once in the reliable checkpoint folder (they are
    a load's worth of bars, small beside the history), because they are
    read twice: in the combined table and to pick what changes.
    """
    ensure_checkpoint_dir(spark)
    stored = tables.price_history(spark, root)
    new = _new_bars(spark, root).checkpoint(eager=True)
    return loading.combined_bars(stored, new), new


def mid_month_renames(spark: SparkSession, root: str) -> DataFrame:
    """Symbol-months that would carry two company names after a load."""
    combined, _ = bars_after_load(spark, root)
    return diagnostics.mid_month_renames(combined)


def return_blockers(spark: SparkSession, root: str) -> DataFrame:
    """Bars that would fail the daily refresh after a load."""
    combined, _ = bars_after_load(spark, root)
    return diagnostics.return_blockers(combined)


# -- history: names, gaps, restated prices ------------------------------------------


def company_name_history(spark: SparkSession, root: str) -> DataFrame:
    """The company names each symbol has carried, and when."""
    rows = loading.accepted_rows(*_landing(spark, root))
    return history.company_name_history(rows, tables.landing_files(spark, root), tables.price_history(spark, root))


def feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per tracked ticker: last good run, runs missed since, and newest bar."""
    files, lines = _landing(spark, root)
    checked = loading.checked_lines(files, lines)
    return history.feed_freshness(
        tables.listings(spark, root),
        files,
        loading.file_status(files, lines, checked=checked),
        loading.without_bad_files(checked),
        tables.price_history(spark, root),
    )


def history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Trading days that only the store or only the vendor has, as runs."""
    rows = loading.accepted_rows(*_landing(spark, root), columns=["path", *schemas.KEY])
    return history.history_gaps(tables.vendor_bars(spark, root), tables.listings(spark, root), rows, tables.price_history(spark, root))


def restate_history(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write all bars, after a load, at the vendor's newest price adjustment.

    They form a table of their own at ``path``; the raw table stays as it is.
    """
    path = path or new_work_dir(spark, "restated-bars")
    rows = loading.accepted_rows(*_landing(spark, root))
    stored = tables.price_history(spark, root)
    combined = loading.combined_bars(stored, loading.first_write_wins(loading.rows_of_new_bars(rows, stored)))
    restated.restate_history(combined, rows, tables.landing_files(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def market_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's newest close, its changes and 52-week range, on restated bars."""
    return restated.market_snapshot(restate_history(spark, root))


def symbol_risk_report(spark: SparkSession, root: str) -> DataFrame:
    """Volatility, largest fall, beta and correlation of each symbol, on restated bars."""
    return restated.symbol_risk_report(restate_history(spark, root))


def corporate_actions(spark: SparkSession, root: str) -> DataFrame:
    """Splits and dividends behind the vendor's price adjustments."""
    return actions.corporate_actions(tables.vendor_bars(spark, root))


def bar_revisions(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write each version of every bar's values, with the time it held, as a table at ``path``."""
    path = path or new_work_dir(spark, "bar-revisions")
    rows = loading.accepted_rows(*_landing(spark, root), columns=["path", "line_no", *schemas.KEY, *revisions.VALUES])
    revisions.bar_revisions(rows, tables.landing_files(spark, root), tables.price_history(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def bar_known_at_run(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's newest bar as it was known at every daily run."""
    return revisions.bar_known_at_run(bar_revisions(spark, root), tables.landing_files(spark, root))


def bars_with_name_in_force(spark: SparkSession, root: str) -> DataFrame:
    """Stored and newly loaded bars under the company name in force on their day."""
    rows, stored = loading.accepted_rows(*_landing(spark, root)), tables.price_history(spark, root)
    names = history.company_name_history(rows, tables.landing_files(spark, root), stored)
    bars = loading.combined_bars(stored, loading.first_write_wins(loading.rows_of_new_bars(rows, stored)))
    return revisions.bars_with_name_in_force(bars, names)


# -- trends, rollups and peers over restated bars ---------------------------------------


def exponential_averages(spark: SparkSession, root: str) -> DataFrame:
    """12- and 26-bar exponential means of every symbol's close."""
    return trends.exponential_averages(restate_history(spark, root))


def fall_and_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Every fall of 20% or more from a high, with its low and recovery."""
    return trends.fall_and_recovery(restate_history(spark, root))


def sector_index(spark: SparkSession, root: str) -> DataFrame:
    """One index line per sector, each symbol weighing the same."""
    return trends.sector_index(restate_history(spark, root), tables.listings(spark, root))


def market_cube(spark: SparkSession, root: str) -> DataFrame:
    """Returns and volume by exchange, sector and month, with every subtotal."""
    return rollups.market_cube(restate_history(spark, root), tables.listings(spark, root))


def return_bands(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Yearly quantiles of daily returns per sector, from monthly summaries written at ``path``."""
    path = path or new_work_dir(spark, "return-summaries")
    rollups.return_summaries(restate_history(spark, root)).write.parquet(path)
    return rollups.return_bands(spark.read.parquet(path), tables.listings(spark, root))


def correlated_symbols(spark: SparkSession, root: str) -> DataFrame:
    """For each symbol the five others whose daily returns move most like its own."""
    return peers.correlated_symbols(restate_history(spark, root))
