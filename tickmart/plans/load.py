"""Load stage: landed CSV files into the append-only raw table.

All files are loaded together: list, validate headers, parse by name, type,
reject bad files whole, keep the first row of each key in priority order,
skip stored keys, number the new bars, append. Two things are staged in the
reliable checkpoint folder: the parsed and checked lines (so the lines are
parsed once, whatever reads them next) and the numbered new bars (so the
per-file counts and the returned rows describe exactly what was appended).
A retry after a lost executor recomputes nothing that was already decided.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.operators import loading
from tickmart.operators.sequence import with_serial_id
from tickmart.session import ensure_checkpoint_dir, new_work_dir
from tickmart.sources import tables
from tickmart.sources.warehouse import RawTable

log = logging.getLogger(__name__)

INSERTED_COLUMNS = [
    "symbol",
    "trade_date",
    "company_name",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "id",
    "ingested_at",
]


@dataclass
class LoadResult:
    inserted: DataFrame
    stats: DataFrame
    rejected: DataFrame


def _load_time(at: dt.datetime | str | None) -> Column:
    return F.localtimestamp() if at is None else F.lit(str(at)).cast("timestamp_ntz")


def plan_new_bars(files: DataFrame, staged: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(status, new)``: per-file verdicts and the bars a load would append."""
    status = loading.file_status(files, None, checked=staged)
    rows = loading.rows_of_new_bars(loading.without_bad_files(staged), stored)
    return status, loading.first_write_wins(rows)


# Lines per block when numbering new bars: a file's positions are counted in
# blocks of this many lines, so even a very large file spreads over tasks.
ID_BLOCK_LINES = 4096


def number_new_bars(new: DataFrame, first_id: int, loaded_at: dt.datetime | str | None = None) -> DataFrame:
    """Ids rising in (path, line_no) order from ``first_id``, and the load time.

    Numbering reads its input twice, so the new bars are staged first.
    """
    new = new.checkpoint(eager=True)
    block = F.floor(F.col("line_no") / F.lit(ID_BLOCK_LINES))
    numbered = with_serial_id(new, "path", ["line_no"], start=first_id, block=block)
    return numbered.withColumn("ingested_at", _load_time(loaded_at))


def load_landing_to_raw(
    files: DataFrame,
    lines: DataFrame,
    raw: RawTable,
    loaded_at: dt.datetime | str | None = None,
) -> LoadResult:
    """Append every landed bar whose key is not stored yet; report per file."""
    spark = files.sparkSession
    ensure_checkpoint_dir(spark)
    stored = raw.read()
    staged = loading.checked_lines(files, lines)
    status, new = plan_new_bars(files, staged, stored)
    status = status.checkpoint(eager=True)
    first_id = raw.max_id() + 1
    numbered = number_new_bars(new, first_id, loaded_at).checkpoint(eager=True)
    raw.append(numbered)
    stats = loading.load_stats(status, numbered).checkpoint(eager=True)
    rejected = status.where(~F.col("accepted")).select("path", "reason", "bad_rows")
    totals = stats.agg(F.sum("inserted").alias("i"), F.sum("skipped").alias("s")).collect()[0]
    log.info("load: %s inserted, %s skipped", totals["i"], totals["s"])
    return LoadResult(inserted=numbered.select(*INSERTED_COLUMNS), stats=stats, rejected=rejected)


def rebuild_raw_from_landing(
    files: DataFrame, lines: DataFrame, dest: str, loaded_at: dt.datetime | str | None = None
) -> LoadResult:
    """Recreate the raw table at ``dest`` from the landing files alone."""
    raw = RawTable(files.sparkSession, dest)
    return load_landing_to_raw(files, lines, raw, loaded_at)


# -- jobs over a data folder ----------------------------------------------------------


def load_landing_to_raw_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the landing inventory into a raw table that starts as ``price_history``."""
    raw = RawTable(
        spark,
        append_path=new_work_dir(spark, "raw") + "/appended",
        base_paths=[f"{root.rstrip('/')}/{schemas.PRICE_HISTORY}.parquet"],
    )
    result = load_landing_to_raw(tables.landing_files(spark, root), tables.landing_lines(spark, root), raw)
    return result.inserted


def rebuild_raw_from_landing_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the raw table from the landing inventory alone, in a fresh folder."""
    dest = new_work_dir(spark, "raw-rebuilt")
    result = rebuild_raw_from_landing(tables.landing_files(spark, root), tables.landing_lines(spark, root), dest)
    return result.inserted


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``landing_files``, ``landing_lines`` and
# ``price_history``: the bars a load appends with their ids, without the load
# time. New ids continue from the largest stored id in (path, line_no) order.
# ---------------------------------------------------------------------------

LOADED_BARS_SQL = f"""
SELECT symbol, trade_date, company_name, open_price, high_price, low_price, close_price, volume,
  (SELECT coalesce(max(id), 0) FROM price_history) + row_number() OVER (ORDER BY path, line_no) AS id
FROM ({loading.NEW_BARS_SQL})
"""

REBUILT_RAW_SQL = f"""
SELECT symbol, trade_date, company_name, open_price, high_price, low_price, close_price, volume,
  row_number() OVER (ORDER BY path, line_no) AS id
FROM ({loading.FIRST_WRITE_WINS_SQL})
"""
