"""Moving-average crossings reported once, as landed files arrive.

The landing folder is read as a file stream. A file restates its symbol's
history, so its crossings are found among its own bars; only those dated after
the symbol's mark, the newest day seen so far, are news.

Each batch writes the newest day that its files bring per symbol and the
crossings it reports, both in a folder named for the batch. A symbol's mark
follows from the days of earlier batches, so a batch that runs again after a
failure finds the same marks and replaces its own folders. Within a batch the
mark before each file is a running maximum over the symbol's files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.functions.numeric import PRICE
from tickmart.operators import loading, metrics, signals
from tickmart.sources import landing
from tickmart.streaming.ingest import NO_AGE_LIMIT

CROSSINGS = "symbol string, trade_date date, direction string, ma_7d decimal(15,4), ma_30d decimal(15,4), path string, batch long"
NEWEST = "symbol string, newest date, batch long"


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What earlier batches wrote to ``path``; nothing before the first one."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def file_crossings(rows: DataFrame) -> DataFrame:
    """The crossings among each file's own bars, per symbol.

    ``rows`` are those of accepted files. Of several rows for one day the first
    line counts.
    """
    first = F.min(F.struct("line_no", "close_price"))["close_price"]
    bars = rows.groupBy("path", *schemas.KEY).agg(first.alias("close_price"))
    # The averages run over one file's bars of one symbol, which stands for a symbol here.
    series = bars.select(F.struct("path", "symbol").alias("symbol"), "trade_date", "close_price")
    averages = series.select(
        *schemas.KEY,
        metrics.moving_average(metrics.SHORT_FRAME).cast(PRICE).alias("ma_7d"),
        metrics.moving_average(metrics.LONG_FRAME).cast(PRICE).alias("ma_30d"),
    )
    return signals.ma_crossovers(averages).select("symbol.path", "symbol.symbol", "trade_date", "direction", "ma_7d", "ma_30d")


def news(rows: DataFrame, files: DataFrame, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Crossings that ``files`` report, and the newest day they bring per symbol.

    ``marks`` has ``symbol, mark``. Files count in the order of their
    modification time, then path. The first file of a symbol without a mark
    reports nothing.
    """
    brought = rows.groupBy("path", "symbol").agg(F.max("trade_date").alias("newest")).join(files.select("path", "modified_at"), "path")
    earlier = Window.partitionBy("symbol").orderBy("modified_at", "path").rowsBetween(Window.unboundedPreceding, -1)
    # greatest() skips nulls.
    before = brought.withColumn("seen", F.max("newest").over(earlier)).join(marks, "symbol", "left")
    before = before.select("path", "symbol", F.greatest("seen", "mark").alias("mark"))
    found = file_crossings(rows).join(before, ["path", "symbol"]).where("trade_date > mark")
    return found.select("symbol", "trade_date", "direction", "ma_7d", "ma_30d", "path"), brought.groupBy("symbol").agg(F.max("newest").alias("newest"))


def live_crossovers(spark: SparkSession, landing_base: str, stored: DataFrame, state: str, available_now: bool = True) -> DataFrame:
    """Report the crossings of all files landed since the last call; returns all reported so far.

    ``stored`` is the raw table as it was when the stream first started: a
    symbol's first mark is its newest bar there. ``state`` is a shared folder that
    holds the checkpoint, the marks and the reported crossings.
    """
    landing_base, state = landing_base.rstrip("/"), state.rstrip("/")
    texts = landing.landing_texts(spark.readStream.option("maxFileAge", NO_AGE_LIMIT), f"{landing_base}/landing")
    first = stored.groupBy("symbol").agg(F.max("trade_date").alias("newest"))

    def report(batch: DataFrame, number: int) -> None:
        files, lines = landing.split_landing_texts(batch, landing_base)
        rows = loading.accepted_rows(files, lines)
        seen = read_batches(spark, f"{state}/newest", NEWEST).where(F.col("batch") < number).select("symbol", "newest")
        marks = first.union(seen).groupBy("symbol").agg(F.max("newest").alias("mark"))
        found, newest = news(rows, files, marks)
        found.write.mode("overwrite").parquet(f"{state}/crossings/batch={number}")
        newest.write.mode("overwrite").parquet(f"{state}/newest/batch={number}")

    writer = texts.writeStream.foreachBatch(report).option("checkpointLocation", f"{state}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    writer.start().awaitTermination()
    return read_batches(spark, f"{state}/crossings", CROSSINGS).drop("batch")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``landing_files``, ``landing_lines`` and
# ``price_history``, used by the tests.
# ---------------------------------------------------------------------------

_MEAN_SQL = """CAST(CAST((2 * sum(c) OVER {0} + count(*) OVER {0}) // (2 * count(*) OVER {0}) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(15,4))"""

LIVE_CROSSOVERS_SQL = f"""
WITH u AS MATERIALIZED (
  SELECT path, symbol, trade_date, CAST(close_price * 10000 AS HUGEINT) AS c FROM ({loading.UNION_SNAPSHOTS_SQL})
  QUALIFY row_number() OVER (PARTITION BY path, symbol, trade_date ORDER BY line_no) = 1
), a AS (
  SELECT path, symbol, trade_date, row_number() OVER w AS bar, {_MEAN_SQL.format("s")} AS ma_7d, {_MEAN_SQL.format("l")} AS ma_30d
  FROM u WINDOW w AS (PARTITION BY path, symbol ORDER BY trade_date), s AS (PARTITION BY path, symbol ORDER BY trade_date ROWS 6 PRECEDING),
    l AS (PARTITION BY path, symbol ORDER BY trade_date ROWS 29 PRECEDING)
), p AS (
  SELECT *, CAST(sign(ma_7d - ma_30d) AS INTEGER) AS s, last(CASE WHEN bar >= 30 AND ma_7d <> ma_30d THEN CAST(sign(ma_7d - ma_30d) AS INTEGER) END IGNORE NULLS)
    OVER (PARTITION BY path, symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM a
), n AS (
  SELECT path, symbol, max(trade_date) AS newest, any_value(f.modified_at) AS arrived FROM u JOIN landing_files f USING (path) GROUP BY 1, 2
), m AS (
  SELECT n.path, n.symbol, greatest(h.mark, max(n.newest) OVER (PARTITION BY n.symbol ORDER BY arrived, n.path ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark
  FROM n LEFT JOIN (SELECT symbol, max(trade_date) AS mark FROM price_history GROUP BY 1) h ON h.symbol = n.symbol
)
SELECT p.symbol, p.trade_date, CASE WHEN p.s = 1 THEN 'bullish' ELSE 'bearish' END AS direction, p.ma_7d, p.ma_30d, p.path
FROM p JOIN m ON m.path = p.path AND m.symbol = p.symbol
WHERE p.bar >= 31 AND p.s <> 0 AND p.before IS NOT NULL AND p.s <> p.before AND p.trade_date > m.mark
"""
