"""Writing landing CSV files, one named file per ticker and run date.

Spark's CSV writer names its own part files, but the loader's priority rule
depends on file names, so each file is written whole by one task: rows are
formatted to text by built-in column expressions, repeated lines are counted
(so a file's group holds its distinct lines only), and a grouped pandas
function per file path writes the header and the lines in date order. Each file is
written to a temporary name and renamed into place, so a retried task (after
a lost executor) rewrites the same complete file.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.functions.csvtext import cents_text, integer_text, quote_minimal
from tickmart.session import is_local_path, local_path, qualified

LANDING_HEADER = "date,ticker,company,open,high,low,close,volume"

# Schemes that the file writer knows.
WRITABLE = ("file", "hdfs", "viewfs", "s3", "s3a", "gs", "abfs", "abfss")

SUMMARY_SCHEMA = (
    "path string, ticker string, data_lines bigint, header string, first_line string, "
    "first_date date, last_date date"
)


def landing_line(rows: DataFrame) -> DataFrame:
    """Add the CSV text of each landing row (``line``) in the landing dialect."""
    return rows.withColumn(
        "line",
        F.concat_ws(
            ",",
            F.date_format("date", "yyyy-MM-dd"),
            quote_minimal(F.col("ticker")),
            quote_minimal(F.col("company")),
            cents_text(F.col("open")),
            cents_text(F.col("high")),
            cents_text(F.col("low")),
            cents_text(F.col("close")),
            integer_text(F.col("volume")),
        ),
    )


def _open_output(dest: str, name: str):
    """(writer, finish) for ``dest/name``: write to a temporary name, then rename."""
    if is_local_path(dest):
        folder = local_path(dest)
        os.makedirs(folder, exist_ok=True)
        final = os.path.join(folder, name)
        tmp = os.path.join(folder, f".{name}.{uuid.uuid4().hex}.tmp")
        handle = open(tmp, "wb")

        def finish():
            handle.close()
            os.replace(tmp, final)

        return handle, finish
    from pyarrow import fs as pafs

    # The writer calls the S3 file system by another name than Spark clusters do.
    filesystem, root = pafs.FileSystem.from_uri("s3:" + dest.removeprefix("s3a:") if dest.startswith("s3a:") else dest)
    final = f"{root.rstrip('/')}/{name}"
    tmp = f"{root.rstrip('/')}/.{name}.{uuid.uuid4().hex}.tmp"
    filesystem.create_dir(root, recursive=True)
    stream = filesystem.open_output_stream(tmp)

    def finish_remote():
        stream.close()
        filesystem.move(tmp, final)

    return stream, finish_remote


def writable(spark: SparkSession, dest: str) -> str:
    """``dest`` with its scheme, which must be one that the file writer knows."""
    dest = qualified(spark, dest)
    scheme = dest.split(":")[0]
    if scheme not in WRITABLE:
        raise ValueError(f"landing files can't be written to {dest}: scheme {scheme} is none of {', '.join(WRITABLE)}")
    return dest


def write_files(rows: DataFrame, dest: str, header: str = LANDING_HEADER) -> DataFrame:
    """Write one CSV file per ``path`` under ``dest``; return one summary row per file.

    ``rows`` needs ``path``, ``date``, ``ticker`` and ``line``. Lines are
    written in date order; repeated rows give repeated lines. The returned
    DataFrame performs the writes when evaluated. ``dest`` without a scheme is
    a folder of the default file system.
    """
    dest = writable(rows.sparkSession, dest)

    def write_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["date", "line"], kind="stable")
        name = pdf["path"].iloc[0]
        handle, finish = _open_output(dest, name)
        handle.write((header + "\n").encode("utf-8"))
        for line, copies in zip(pdf["line"], pdf["copies"]):
            handle.write(((line + "\n") * int(copies)).encode("utf-8"))
        finish()
        return pd.DataFrame(
            {
                "path": [name],
                "ticker": [pdf["ticker"].iloc[0]],
                "data_lines": [int(pdf["copies"].sum())],
                "header": [header],
                "first_line": [pdf["line"].iloc[0]],
                "first_date": [pdf["date"].iloc[0]],
                "last_date": [pdf["date"].iloc[-1]],
            }
        )

    # Repeated rows give repeated lines; counting them first (a partial
    # aggregate) bounds each file's group by its distinct lines.
    distinct = rows.groupBy("path", "date", "ticker", "line").agg(F.count(F.lit(1)).alias("copies"))
    return distinct.groupBy("path").applyInPandas(write_group, SUMMARY_SCHEMA)


def blank_files(written: DataFrame, dest: str, pattern: str) -> int:
    """Replace files under ``dest`` whose name fits ``pattern`` and isn't a ``path`` of ``written`` by empty ones.

    The loader passes over empty files. Returns how many were replaced.
    """
    spark = written.sparkSession
    dest = writable(spark, dest)
    try:
        there = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(dest)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0  # no file was ever written there
    names = there.where("length > 0").select(F.regexp_extract("path", r"[^/]*\z", 0).alias("path"))

    def blank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name in batch["path"]:
                _open_output(dest, name)[1]()
            yield batch

    return names.join(written.select("path"), "path", "left_anti").mapInPandas(blank, "path string").count()
