"""Incremental landing ingest as a Structured Streaming query.

The landing folder is read as a file stream of whole-file texts; each
micro-batch is loaded with the batch loader's rules against the raw table as
it stands, and only new keys are appended. There is deliberately no
watermark: a late bar (dated before its symbol's newest stored bar) is a
valid bar that a load must accept, and the raw table itself is the state.

Each batch takes all files that wait, so their order decides and not how they
were cut into batches; ``maxFileAge`` is set far out so a file restored with an
old modification time is still picked up. Within a batch, the first row of a key in (modified_at, path, line_no) order wins;
across batches the earlier batch has already stored it. The checkpoint
records which files each batch consumed, so a stop and restart neither
repeats nor loses a file; a batch re-run after a failure is idempotent
because it appends only keys that are not stored yet.

Row-frame windows are not supported on streams, so the marts are rebuilt in
batch after the stream has caught up.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.operators import loading
from tickmart.plans import load, transform
from tickmart.session import stored
from tickmart.sources import landing
from tickmart.sources.warehouse import RawTable, Warehouse

log = logging.getLogger(__name__)

STREAM_PRIORITY = ("modified_at", "path", "line_no")
NO_AGE_LIMIT = "36500d"


def load_batch(files: DataFrame, lines: DataFrame, raw: RawTable, loaded_at=None) -> DataFrame:
    """Load one micro-batch of files; returns the per-file load stats."""
    # Written beforehand, so the size is known: few files are broadcast and the lines stay in place.
    files = stored(files.hint("rebalance"), "landed-files")
    staged = loading.checked_lines(files, lines)
    status = loading.file_status(files, None, checked=staged).checkpoint(eager=True)
    rows = loading.rows_of_new_bars(loading.without_bad_files(staged), raw.read())
    new = loading.first_write_wins(rows.join(files.select("path", "modified_at"), "path"), STREAM_PRIORITY).drop("modified_at")
    first_id = raw.max_id() + 1
    staged = load.number_new_bars(new, first_id, loaded_at).checkpoint(eager=True)
    raw.append(staged)
    return loading.load_stats(status, staged)


def start_ingest(
    spark: SparkSession,
    landing_base: str,
    raw: RawTable,
    checkpoint: str,
    available_now: bool = True,
    loaded_at: dt.datetime | str | None = None,
):
    """Start the file-stream ingest; returns the ``StreamingQuery``."""
    landing_base = landing_base.rstrip("/")
    reader = spark.readStream.option("maxFileAge", NO_AGE_LIMIT)
    texts = landing.landing_texts(reader, f"{landing_base}/landing")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        files, lines = landing.split_landing_texts(batch, landing_base)
        stats = load_batch(files, lines, raw, loaded_at)
        totals = stats.agg(
            F.count(F.lit(1)).alias("files"),
            F.coalesce(F.sum("inserted"), F.lit(0)).alias("inserted"),
            F.coalesce(F.sum("skipped"), F.lit(0)).alias("skipped"),
        ).collect()[0]
        log.info(
            "ingest batch %d: %d files, %d inserted, %d skipped",
            batch_id, totals["files"], totals["inserted"], totals["skipped"],
        )

    writer = texts.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_landing_folder(
    spark: SparkSession,
    landing_base: str,
    raw: RawTable,
    checkpoint: str,
    warehouse: Warehouse | None = None,
    loaded_at: dt.datetime | str | None = None,
) -> DataFrame:
    """Ingest everything landed so far, then rebuild the marts in batch.

    Returns the rows appended by this and earlier runs of the stream.
    """
    query = start_ingest(spark, landing_base, raw, checkpoint, True, loaded_at)
    query.awaitTermination()
    if warehouse is not None:
        try:
            transform.refresh_daily_mart(raw.read(), warehouse)
            transform.refresh_monthly_mart(warehouse)
        except Exception:
            # The appended bars stand; the marts keep their previous versions.
            log.exception("mart rebuild after ingest failed")
    return appended_rows(raw)


def appended_rows(raw: RawTable) -> DataFrame:
    """Rows the stream appended (the raw table's append folder)."""
    spark = raw.spark
    appended = RawTable(spark, raw.append_path)
    return appended.read().select(*load.INSERTED_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``landing_files``, ``landing_lines`` and
# ``price_history``: the bars an ingest of every landed file appends, without
# the load-time columns (``id``, ``ingested_at``).
# ---------------------------------------------------------------------------

INGESTED_BARS_SQL = f"""
SELECT symbol, trade_date, company_name, open_price, high_price, low_price, close_price, volume FROM (
  SELECT u.*, row_number() OVER (
    PARTITION BY u.symbol, u.trade_date ORDER BY f.modified_at, u.path, u.line_no) AS rn
  FROM ({loading.UNION_SNAPSHOTS_SQL}) u JOIN landing_files f USING (path)
) w
WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM price_history p WHERE p.symbol = w.symbol AND p.trade_date = w.trade_date
)
"""
