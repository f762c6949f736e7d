"""Publishing the raw table and marts to a relational database over JDBC.

Dashboards and APIs read the bars from a database. Each table is written with
``mode("overwrite")`` (the target's contents are replaced) and read back
partitioned on its date column, so the read runs as parallel range queries.
The round trip is checked row for row with ``exceptAll`` in both directions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart import schemas


def _bounds(df: DataFrame, column: str) -> tuple:
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).collect()[0]
    return row["lo"], row["hi"]


def publish_table(
    df: DataFrame,
    url: str,
    table: str,
    date_column: str,
    properties: dict[str, str] | None = None,
    partitions: int = 16,
) -> tuple[DataFrame, DataFrame]:
    """Replace ``table`` with ``df``; return (source, read back)."""
    spark = df.sparkSession
    props = dict(properties or {})
    df.write.mode("overwrite").jdbc(url, table, properties=props)
    lo, hi = _bounds(df, date_column)
    if lo is None:
        back = spark.read.jdbc(url, table, properties=props)
    else:
        back = spark.read.jdbc(
            url,
            table,
            column=date_column,
            lowerBound=str(lo),
            upperBound=str(hi),
            numPartitions=partitions,
            properties=props,
        )
    return df, back.select(*df.columns)


def publish_to_database(
    spark: SparkSession,
    raw: DataFrame,
    daily: DataFrame,
    monthly: DataFrame,
    url: str,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Write the three tables and verify each round trip, one row per table."""
    targets = [
        (schemas.RAW_TABLE_NAME, raw, "trade_date"),
        (schemas.DAILY_MART_NAME, daily, "trade_date"),
        (schemas.MONTHLY_MART_NAME, monthly, "month_start"),
    ]
    rows = []
    for name, df, date_column in targets:
        source, back = publish_table(df, url, name, date_column, properties)
        source_rows, target_rows = source.count(), back.count()
        missing = source.exceptAll(back).limit(1).count()
        extra = back.exceptAll(source).limit(1).count()
        rows.append((name, source_rows, target_rows, source_rows == target_rows and not missing and not extra))
    return spark.createDataFrame(
        rows, "table_name string, source_rows bigint, target_rows bigint, equal boolean"
    )
