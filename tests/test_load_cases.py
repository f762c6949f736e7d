"""Load rules on small landing files built here.

The tickers, company names and prices below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tickmart.operators import loading
from tickmart.plans import load

HEADER = "date,ticker,company,open,high,low,close,volume"


def landing(spark, files):
    """``files``: list of (path, header, [lines], modified_at)."""
    frows, lrows = [], []
    for path, header, lines, *rest in files:
        body = header + "\n" + "".join(line + "\n" for line in lines) if header is not None else ""
        modified = rest[0] if rest else dt.datetime(2025, 12, 22, 12, 30)
        frows.append((path, dt.date(2025, 12, 22), modified, len(body.encode()), header or ""))
        lrows += [(path, i + 1, line) for i, line in enumerate(lines)]
    f = spark.createDataFrame(
        frows, "path string, run_date date, modified_at timestamp_ntz, size_bytes bigint, header string"
    )
    ln = spark.createDataFrame(lrows, "path string, line_no int, line string")
    return f, ln


def status_of(spark, files):
    f, ln = landing(spark, files)
    return {r["path"]: r.asDict() for r in loading.file_status(f, ln).collect()}


def test_reordered_extra_and_missing_columns(spark):
    files = [
        ("landing/a/A_raw_2024-01-03.csv", "ticker,company,date,open,high,low,close,volume,dividends",
         ["AAA,A Co,2024-01-02,1,2,0.5,1.5,100,0.0"]),
        ("landing/a/B_raw_2024-01-03.csv", "date,ticker,company,open,high,low,close",
         ["2024-01-02,BBB,B Co,1,2,0.5,1.5"]),
        ("landing/a/C_raw_2024-01-03.csv", "Date,Ticker,Company,Open,High,Low,Close,Volume",
         ["2024-01-02,CCC,C Co,1,2,0.5,1.5,1"]),
    ]
    st = status_of(spark, files)
    assert st["landing/a/A_raw_2024-01-03.csv"]["accepted"] is True
    assert st["landing/a/B_raw_2024-01-03.csv"]["reason"] == "missing columns"
    assert st["landing/a/C_raw_2024-01-03.csv"]["reason"] == "missing columns"
    f, ln = landing(spark, files)
    rows = loading.accepted_rows(f, ln).collect()
    assert len(rows) == 1 and rows[0]["symbol"] == "AAA" and rows[0]["close_price"] == Decimal("1.5")


def test_bad_rows_reject_the_whole_file(spark):
    good = "2024-01-02,AAA,A Co,1,2,0.5,1.5,100"
    cases = {
        "bad_date": "01/02/2024,AAA,A Co,1,2,0.5,1.5,100",
        "year_only": "2024,AAA,A Co,1,2,0.5,1.5,100",
        "junk_date": "2024-01-02 junk,AAA,A Co,1,2,0.5,1.5,100",
        "blank_volume": "2024-01-03,AAA,A Co,1,2,0.5,1.5,",
        "blank_close": "2024-01-03,AAA,A Co,1,2,0.5,,100",
        "long_symbol": "2024-01-03,ABCDEFGHIJKLMNOPQRSTU,A Co,1,2,0.5,1.5,100",
        "surplus": "2024-01-03,AAA,A Co,1,2,0.5,1.5,100,7",
    }
    files = [(f"landing/b/{k}_raw_2024-01-03.csv", HEADER, [good, line]) for k, line in cases.items()]
    files.append(("landing/b/ok_raw_2024-01-03.csv", HEADER, [good, "2024-01-03 00:00:00,AAA,A Co,1,2,0.5,1.5,100.9"]))
    files.append(("landing/b/empty_raw_2024-01-03.csv", HEADER, []))
    st = status_of(spark, files)
    for k in cases:
        assert st[f"landing/b/{k}_raw_2024-01-03.csv"]["reason"] == "bad rows", k
        assert st[f"landing/b/{k}_raw_2024-01-03.csv"]["bad_rows"] == 1, k
    assert st["landing/b/ok_raw_2024-01-03.csv"]["accepted"] is True
    assert st["landing/b/empty_raw_2024-01-03.csv"]["accepted"] is True
    f, ln = landing(spark, files)
    typed = {r["line_no"]: r for r in loading.accepted_rows(f, ln).where(F.col("path").contains("ok_")).collect()}
    assert typed[2]["volume"] == 100 and typed[2]["trade_date"] == dt.date(2024, 1, 3)


def test_quotes_odd_tickers_and_text_tickers(spark):
    lines = [
        '2024-01-02,^IX,"A ""B"", Inc.",1,2,0.5,1.5,1',
        "2024-01-02,M&M.NS,M Co,1,2,0.5,1.5,1",
        "2024-01-02,E=X,E Co,1,2,0.5,1.5,0",
        "2024-01-02,NA,N Co,1,2,0.5,1.5,1",
        "2024-01-02,7203,T Co,1,2,0.5,1.5,1",
    ]
    f, ln = landing(spark, [("landing/c/x_raw_2024-01-03.csv", HEADER, lines)])
    rows = {r["symbol"]: r for r in loading.accepted_rows(f, ln).collect()}
    assert set(rows) == {"^IX", "M&M.NS", "E=X", "NA", "7203"}
    assert rows["^IX"]["company_name"] == 'A "B", Inc.'


def test_violations_are_listed_in_rule_order(spark):
    files = [("landing/g/A_raw_2024-01-03.csv", HEADER, [
        "bad,,A Co,1,2,,4,5,6",
        "2024-01-02," + "T" * 21 + "," + "N" * 151 + ",1,2,0.5,1.5,100",
        "2024-01-02,AAA,A Co,1,2,0.5,1.5,100",
    ])]
    f, ln = landing(spark, files)
    got = {r["line_no"]: r["violations"] for r in loading.check_constraints(f, ln).collect()}
    assert got == {
        1: ["fields", "null:trade_date", "null:symbol", "null:low_price"],
        2: ["length:symbol", "length:company_name"],
    }


def test_same_rows_from_one_and_many_partitions(spark):
    good = "2024-01-02,AAA,A Co,1,2,0.5,1.5,100"
    f, ln = landing(spark, [
        ("landing/h/A_raw_2024-01-03.csv", HEADER, [good, "2024-01-03,AAA,A Co,1,2,0.5,,100"]),
        ("landing/h/B_raw_2024-01-03.csv", HEADER, [good, "2024-01-03,AAA,A Co,1,2,0.5,1.6,100"]),
    ])
    one, many = (sorted(map(tuple, loading.accepted_rows(f, ln.repartition(n)).collect())) for n in (1, 16))
    assert one == many and {r[0] for r in one} == {"landing/h/B_raw_2024-01-03.csv"}


def test_long_quoted_company_rejects_its_file_only(spark):
    good = "2024-01-02,AAA,A Co,1,2,0.5,1.5,100"
    f, ln = landing(spark, [
        ("landing/h/A_raw_2024-01-03.csv", HEADER, [good.replace("A Co", '"' + 'x,""' * 25_000 + '"')]),
        ("landing/h/B_raw_2024-01-03.csv", HEADER, [good]),
    ])
    got = {r["path"][10:11]: r["accepted"] for r in loading.reject_bad_files(f, ln).collect()}
    assert got == {"A": False, "B": True}


def test_volumes_are_truncated(spark):
    texts = {"100.9999999": 100, "-0.9999999": 0, "1e3": 1000, ".5": 0, "7": 7, "123.0": 123, "x": None, "": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r[0]: r[1] for r in df.select("t", loading.parse_volume(df["t"])).collect()}
    assert got == texts
