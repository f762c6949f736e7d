"""Helpers shared by the corpus operators: reading and staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmart.session import ensure_checkpoint_dir, new_work_dir


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{root}/{table}.parquet")


def staged(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder.

    Rows read more than once, and rows whose numbering must not change when a
    lost task runs again, go through here.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Like ``staged``, but as Parquet, for tables of many small or repetitive rows."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)
