"""Places of rows in an order, without sorting a table or a hot group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart.llm.staging import shuffle_partitions, staged

# ``monotonically_increasing_id`` holds the partition above these bits.
_ROW_BITS = 33


def numbered(df: DataFrame, order: list[Column], by: str | None = None) -> DataFrame:
    """Add ``position``, a row's place from 0 among those with the same ``by``, and ``size``, how many these are.

    ``by`` must not be null. Rows that are equal in ``order`` get places in any
    order. The rows are cut into ranges and sorted within them; a range's first
    place follows from the row counts of the ranges before it. Equal rows may
    lie in several ranges, so no group, however large, falls to one task.
    """
    # Cutting the ranges reads the rows twice.
    keyed = staged(df.withColumns({"_group": F.col(by) if by else F.lit(""), "_tie": F.rand(0)}))
    keys = [F.col("_group"), *order, F.col("_tie")]
    ranged = keyed.repartitionByRange(shuffle_partitions(df.sparkSession), *keys).sortWithinPartitions(*keys)
    rows = staged(ranged.drop("_tie").withColumn("_row", F.monotonically_increasing_id()))
    rows = rows.withColumn("_range", F.shiftright("_row", _ROW_BITS))
    ranges = rows.groupBy("_group", "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    group = Window.partitionBy("_group")
    before = F.sum("_rows").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    start = F.coalesce(before, F.lit(0)) - F.col("_first")
    starts = ranges.select("_group", "_range", start.alias("_start"), F.sum("_rows").over(group).alias("size"))
    placed = rows.join(starts, ["_group", "_range"]).withColumn("position", F.col("_row") + F.col("_start"))
    return placed.drop("_group", "_range", "_row", "_start")
