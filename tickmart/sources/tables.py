"""Reading the market tables of a data folder.

A data folder holds one Parquet dataset per table, ``<root>/<name>.parquet``.
Reads are lazy; Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmart import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored raw table: one bar per (symbol, trade_date)."""
    return read_table(spark, root, schemas.PRICE_HISTORY)


def vendor_bars(spark: SparkSession, root: str) -> DataFrame:
    """The vendor's latest download, all symbols, unadjusted doubles."""
    return read_table(spark, root, schemas.VENDOR_BARS)


def listings(spark: SparkSession, root: str) -> DataFrame:
    """The tracked universe: one row per ticker."""
    return read_table(spark, root, schemas.LISTINGS)


def landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Inventory of landed CSV files: path, run date, mtime, size, header."""
    return read_table(spark, root, schemas.LANDING_FILES)


def landing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of the landed files, numbered from 1 after the header."""
    return read_table(spark, root, schemas.LANDING_LINES)
