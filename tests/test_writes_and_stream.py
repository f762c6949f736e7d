"""Writers, versioned marts and the file-stream ingest.

Landing rows and files below are made up for the tests, except where the
sf0.001 vendor table is read.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tickmart.operators import loading
from tickmart.session import qualified
from tickmart.plans import extract, load
from tickmart.sources import csvfiles, landing, tables, vendor
from tickmart.streaming import ingest

HEADER = "date,ticker,company,open,high,low,close,volume"


def python_line(row) -> str:
    def price(x):
        return "" if x is None or math.isnan(x) else repr(x)

    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(
        [row["date"].isoformat(), row["ticker"], row["company"], price(row["open"]), price(row["high"]),
         price(row["low"]), price(row["close"]), "" if row["volume"] is None else str(row["volume"])]
    )
    return out.getvalue()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_landing_files_match_python_csv(spark, scratch, scale):
    root = data_dir(scale)
    rows = vendor.extract_rows(tables.vendor_bars(spark, root), tables.listings(spark, root))
    dest = f"{scratch}/landing/latest"
    summary = {r["path"]: r for r in extract.write_landing_csv(rows, dest).collect()}
    expected: dict[str, list] = {}
    for r in rows.collect():
        expected.setdefault(r["path"], []).append(r)
    assert set(summary) == set(expected)
    for path, group in expected.items():
        group.sort(key=lambda r: (r["date"], python_line(r)))
        text = open(os.path.join(dest, path), encoding="utf-8").read()
        assert text == HEADER + "\n" + "".join(python_line(r) + "\n" for r in group)
        assert summary[path]["data_lines"] == len(group)
        assert summary[path]["first_line"] == python_line(group[0])
    # The loader reads the written folder back to the same bars.
    files, lines = landing.scan_landing_folder(spark, scratch)
    typed = loading.to_raw_schema(files, lines)
    assert typed.count() == rows.count()
    assert {r["path"] for r in files.collect()} == {f"landing/latest/{p}" for p in expected}


def test_rerun_overwrites_only_its_run_date(spark, scratch):
    root = data_dir("sf0.001")
    feed, listed = tables.vendor_bars(spark, root), tables.listings(spark, root)
    dest = f"{scratch}/landing/latest"
    extract.write_landing_csv(vendor.extract_rows(feed, listed, "2026-01-08"), dest)
    first = extract.write_landing_csv(vendor.extract_rows(feed, listed, "2026-01-09"), dest).count()
    again = extract.write_landing_csv(vendor.extract_rows(feed, listed, "2026-01-09"), dest).count()
    names = sorted(n for n in os.listdir(dest) if not n.startswith("."))
    assert first == again
    assert sum(n.endswith("2026-01-08.csv") for n in names) == first
    assert sum(n.endswith("2026-01-09.csv") for n in names) == first


def _bars(spark, closes):
    rows = [
        ("AAA", dt.date(2024, 1, 1) + dt.timedelta(days=i), "A Co", Decimal(c), Decimal(c), Decimal(c), Decimal(c), 1)
        for i, c in enumerate(closes)
    ]
    return spark.createDataFrame(
        rows,
        "symbol string, trade_date date, company_name string, open_price decimal(15,4), "
        "high_price decimal(15,4), low_price decimal(15,4), close_price decimal(15,4), volume bigint",
    )


def _write_file(base, rel, header, lines, when):
    path = os.path.join(base, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(header + "\n" + "".join(line + "\n" for line in lines))
    stamp = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))


def test_wide_vendor_frame_is_unpivoted(spark):
    # A made-up two-ticker download in the wide layout.
    wide = spark.createDataFrame(
        [("2024-01-02", 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7, 8)],
        "Date string, `Open_A.NS` double, `Close_A.NS` double, `Adj Close_A.NS` double, "
        "`Open_B` double, `Close_B` double, `Adj Close_B` double, `Volume_A.NS` bigint, `Volume_B` bigint",
    )
    rows = {r["ticker"]: r for r in vendor.normalize_columns(wide).collect()}
    assert set(rows) == {"A.NS", "B"}
    assert (rows["A.NS"]["open"], rows["A.NS"]["adj_close"], rows["A.NS"]["volume"]) == (1.0, 3.0, 7)
    assert rows["B"]["high"] is None
    long = spark.createDataFrame([("2024-01-02", "X", 1.0)], "Date string, Ticker string, `Adj Close` double")
    assert vendor.normalize_columns(long).columns == ["date", "ticker", "adj_close"]


def test_repeated_key_check_adds_no_shuffle(spark, small):
    from tickmart.operators import metrics as m

    bars = tables.price_history(spark, small)
    df = m.daily_mart(bars, "2024-01-01 00:00:00", fail_on_repeated_keys=True)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(symbol") == 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_load_jobs_match_reference_sql(spark, scale):
    from conftest import assert_same_rows, duck

    root = data_dir(scale)
    con = duck(root)
    for job, sql in ((load.load_landing_to_raw_job, load.LOADED_BARS_SQL),
                     (load.rebuild_raw_from_landing_job, load.REBUILT_RAW_SQL)):
        got = job(spark, root)
        assert got.where("ingested_at IS NULL").count() == 0
        assert_same_rows(got.drop("ingested_at").collect(), con.execute(sql).fetchall())


def test_extract_reports_every_tracked_ticker(spark, scratch):
    # A made-up download with the vendor's own column names.
    day = dt.datetime(2026, 1, 8)
    feed = spark.createDataFrame(
        [(day, "A", 1.0, 1.0, 1.0, 1.0, 1.0, 5), (day, "X", 1.0, 1.0, 1.0, 1.0, 1.0, 5)],
        "Date timestamp_ntz, Ticker string, Open double, High double, Low double, Close double, `Adj Close` double, Volume bigint",
    )
    listed = spark.createDataFrame([("A", "A Co"), ("B", "B Co")], "ticker string, company string")
    out = extract.extract_to_landing(feed, listed, f"{scratch}/out", report_path=f"{scratch}/report")
    assert out.rows.count() == 1
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/report").collect())) == [
        ("A", 1, day.date(), day.date(), True), ("B", 0, None, None, False)]
    assert [tuple(r) for r in out.missing.collect()] == [("B", "B Co")]


def test_rerun_empties_the_file_of_a_ticker_without_rows(spark, scratch):
    root = data_dir("sf0.001")
    feed, listed = tables.vendor_bars(spark, root), tables.listings(spark, root)
    dest = f"{scratch}/landing/latest"
    extract.extract_to_landing(feed, listed, dest, "2026-01-08")
    first = extract.extract_to_landing(feed, listed, dest, "2026-01-09").files.collect()
    gone = first[0]["ticker"]
    again = extract.extract_to_landing(feed.where(F.col("ticker") != gone), listed, dest, "2026-01-09").files
    assert again.count() == len(first) - 1
    empty = [n for n in os.listdir(dest) if n.endswith(".csv") and not os.path.getsize(f"{dest}/{n}")]
    assert empty == [first[0]["path"]]
    files, _ = landing.scan_landing_folder(spark, scratch)
    assert gone.replace(".", "_") not in {r["path"].split("/")[-1].split("_raw_2026-01-09")[0] for r in landing.list_landing_files(files).collect()}


def test_files_go_to_the_default_file_system(spark, scratch):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    rows = spark.createDataFrame([], "path string, date date, ticker string, line string")
    try:
        conf.set("fs.defaultFS", "hdfs://localhost:9")  # never connected to
        assert qualified(spark, "/data/landing") == "hdfs://localhost:9/data/landing"
        assert qualified(spark, f"file://{scratch}") == f"file:{scratch}"
    finally:
        conf.set("fs.defaultFS", before)
    assert qualified(spark, scratch) == f"file:{scratch}"
    with pytest.raises(ValueError, match="scheme webhdfs"):
        csvfiles.write_files(rows, "webhdfs://localhost:9/data")
