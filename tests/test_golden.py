"""Hand-checked series: metric values, frame edges, rounding rules and checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickmart.functions.numeric import round_cents_half_even
from tickmart.operators import metrics, quality, reports, signals

D = dt.date.fromisoformat

# Made-up bars for the tests: (symbol, date, close, volume). Weekend gaps, a month boundary, a flat day,
# zero volume, volume beyond 32 bits, a one-bar symbol, a negative tie.
SERIES = [
    ("AAA", "2024-01-24", "100.00", 1000),
    ("AAA", "2024-01-25", "102.00", 1100),
    ("AAA", "2024-01-26", "101.00", 1200),
    ("AAA", "2024-01-29", "105.00", 1300),
    ("AAA", "2024-01-30", "105.00", 0),
    ("AAA", "2024-01-31", "103.50", 1500),
    ("AAA", "2024-02-01", "108.25", 1600),
    ("AAA", "2024-02-02", "107.00", 1700),
    ("AAA", "2024-02-05", "110.10", 1800),
    ("BBB.NS", "2024-01-30", "160.00", 3000000000),
    ("BBB.NS", "2024-01-31", "159.99", 3000000000),
    ("CCC", "2024-02-01", "50.00", 10),
]

EXPECTED_DAILY = {
    ("AAA", "2024-01-24"): (None, "100.0000", "100.0000", "0.000000"),
    ("AAA", "2024-01-25"): ("2.0000", "101.0000", "101.0000", "1.000000"),
    ("AAA", "2024-01-26"): ("-0.9804", "101.0000", "101.0000", "0.816497"),
    ("AAA", "2024-01-29"): ("3.9604", "102.0000", "102.0000", "1.870829"),
    ("AAA", "2024-01-30"): ("0.0000", "102.6000", "102.6000", "2.059126"),
    ("AAA", "2024-01-31"): ("-1.4286", "102.7500", "102.7500", "1.909407"),
    ("AAA", "2024-02-01"): ("4.5894", "103.5357", "103.5357", "2.613251"),
    ("AAA", "2024-02-02"): ("-1.1547", "104.5357", "103.9688", "2.399511"),
    ("AAA", "2024-02-05"): ("2.8972", "105.6929", "104.6500", "2.814811"),
    ("BBB.NS", "2024-01-30"): (None, "160.0000", "160.0000", "0.000000"),
    ("BBB.NS", "2024-01-31"): ("-0.0063", "159.9950", "159.9950", "0.005000"),
    ("CCC", "2024-02-01"): (None, "50.0000", "50.0000", "0.000000"),
}

EXPECTED_MONTHLY = {
    ("AAA", "2024-01-01"): ("102.7500", "100.0000", "105.0000", "100.0000", "103.5000", "3.5000", 6100, 6),
    ("AAA", "2024-02-01"): ("108.4500", "107.0000", "110.1000", "108.2500", "110.1000", "1.7090", 5100, 3),
    ("BBB.NS", "2024-01-01"): ("159.9950", "159.9900", "160.0000", "160.0000", "159.9900", "-0.0063", 6000000000, 2),
    ("CCC", "2024-02-01"): ("50.0000", "50.0000", "50.0000", "50.0000", "50.0000", "0.0000", 10, 1),
}


def bars_of(spark, series):
    rows = [
        (s, D(d), f"Company {s}", Decimal(c) - 1, Decimal(c) + 2, Decimal(c) - 2, Decimal(c), v)
        for s, d, c, v in series
    ]
    schema = (
        "symbol string, trade_date date, company_name string, open_price decimal(15,4), "
        "high_price decimal(15,4), low_price decimal(15,4), close_price decimal(15,4), volume bigint"
    )
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def bars(spark):
    return bars_of(spark, SERIES)


def dec(x):
    return None if x is None else Decimal(x)


def test_daily_mart_values(bars):
    out = metrics.daily_mart(bars, "2024-03-01 00:00:00").collect()
    assert len(out) == len(SERIES)
    by_key = {(r["symbol"], r["trade_date"].isoformat()): r for r in out}
    for key, (ret, ma7, ma30, vol) in EXPECTED_DAILY.items():
        r = by_key[key]
        assert r["daily_return_pct"] == dec(ret), key
        assert r["ma_7d"] == dec(ma7), key
        assert r["ma_30d"] == dec(ma30), key
        assert abs(r["volatility_7d"] - dec(vol)) <= Decimal("0.000001"), key
        # Reading the wrong price column would shift these by 1 or 2.
        assert r["open_price"] == r["close_price"] - 1
    ids = sorted((r["symbol"], r["trade_date"], r["id"]) for r in out)
    assert [i for _, _, i in ids] == list(range(1, len(SERIES) + 1))
    assert {r["transformed_at"] for r in out} == {dt.datetime(2024, 3, 1)}


def test_monthly_mart_values(bars):
    out = metrics.monthly_mart(bars, "2024-03-01 00:00:00").collect()
    got = {
        (r["symbol"], r["month_start"].isoformat()): (
            str(r["avg_close_price"]), str(r["min_close_price"]), str(r["max_close_price"]),
            str(r["month_open_price"]), str(r["month_close_price"]), str(r["monthly_return_pct"]),
            r["total_volume"], r["trading_days"],
        )
        for r in out
    }
    assert got == EXPECTED_MONTHLY
    assert sorted(r["id"] for r in out) == [1, 2, 3, 4]


def test_best_days_order_and_null_last(bars):
    out = reports.best_days(bars).collect()
    assert [str(r["daily_return_pct"]) for r in out[:4]] == ["4.59", "3.96", "2.90", "2.00"]
    assert out[9]["daily_return_pct"] is None


def test_mart_quality_report_passes(bars):
    daily = metrics.with_daily_metrics(bars)
    monthly = metrics.monthly_aggregates(bars)
    rows = {r["check"]: r for r in quality.mart_quality_report(bars, daily, monthly).collect()}
    assert rows["row_parity"]["observed"] == 12
    assert rows["null_returns"]["observed"] == 3
    assert rows["month_coverage"]["observed"] == 2
    assert rows["all_checks"]["observed"] == 6 and rows["all_checks"]["passed"] is True


def test_quality_checks_fail_on_broken_input(spark, bars):
    repeated = bars.unionByName(bars.limit(1))
    nulls = bars.withColumn("close_price", F.when(F.col("symbol") == "CCC", None).otherwise(F.col("close_price")))
    assert quality.check_raw_duplicates(repeated).collect()[0]["passed"] is False
    assert quality.check_raw_nulls(nulls).collect()[0]["observed"] == 1
    assert quality.check_mart_duplicates(repeated).collect()[0]["observed"] == 1
    daily = metrics.with_daily_metrics(bars)
    assert quality.check_row_parity(repeated, daily).collect()[0]["passed"] is False
    assert quality.check_null_closes(nulls).collect()[0]["passed"] is False
    assert quality.check_null_dates(bars.withColumn("trade_date", F.lit(None).cast("date"))).collect()[0]["passed"] is False
    assert quality.check_null_returns(repeated, daily).collect()[0]["passed"] is True
    extra_null = daily.withColumn("daily_return_pct", F.lit(None).cast("decimal(10,4)"))
    assert quality.check_null_returns(bars, extra_null).collect()[0]["passed"] is False


def test_frame_edges(spark):
    series = [("EDGE", (D("2020-01-01") + dt.timedelta(days=i)).isoformat(), str(i + 1), 1) for i in range(35)]
    out = metrics.with_daily_metrics(bars_of(spark, series)).orderBy("trade_date").collect()
    assert out[6]["ma_7d"] == Decimal("4") and out[7]["ma_7d"] == Decimal("5")
    assert out[29]["ma_30d"] == Decimal("15.5") and out[30]["ma_30d"] == Decimal("16.5")
    assert all(r["volatility_7d"] == Decimal("2") for r in out[6:])


def test_zero_previous_close_fails(spark):
    series = [("ZZZ", "2024-01-02", "0", 1), ("ZZZ", "2024-01-03", "5", 1)]
    with pytest.raises(Exception):
        metrics.with_daily_metrics(bars_of(spark, series)).collect()


def test_round_cents_half_even(spark):
    values = [0.125, 0.575, 1.005, 1.015, 2.675, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_cents_half_even(F.col("x"))).collect()]
    assert got[:5] == [0.12, 0.57, 1.0, 1.01, 2.68]
    assert got[5] != got[5]


def test_crossovers_on_a_turning_series(spark):
    closes = [100 - i for i in range(40)] + [60 + 3 * i for i in range(30)]
    series = [("TURN", (D("2020-01-01") + dt.timedelta(days=i)).isoformat(), str(c), 1) for i, c in enumerate(closes)]
    daily = metrics.with_daily_metrics(bars_of(spark, series))
    out = signals.ma_crossovers(daily).collect()
    assert [r["direction"] for r in out] == ["bullish"]
    rows = daily.orderBy("trade_date").collect()
    signs = [(r["ma_7d"] > r["ma_30d"]) - (r["ma_7d"] < r["ma_30d"]) for r in rows]
    flips = [i for i in range(31, len(rows)) if signs[i] == 1 and signs[i - 1] == -1]
    assert [rows[i]["trade_date"] for i in flips] == [out[0]["trade_date"]]


def test_landed_price_and_volume_text(spark):
    from tickmart.operators.loading import parse_price, parse_volume

    texts = ["1.00005", "-1.00005", "2.00004999", "123.0", "1e3", "abc", "", "99999999999.99995", "100.9", "-100.9"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_price(F.col("t")).alias("p"), parse_volume(F.col("t")).alias("v")).collect()
    prices = [r["p"] for r in got]
    assert prices[:5] == [Decimal("1.0001"), Decimal("-1.0001"), Decimal("2.0000"), Decimal("123"), Decimal("1000")]
    assert prices[5:8] == [None, None, None]
    assert [r["v"] for r in got][8:] == [100, -100]


def test_verify_raw_returns_checks_coverage_and_latest(bars):
    result = quality.verify_raw(bars, "AAA", 3)
    checks = {r["check"]: r for r in result.checks.collect()}
    assert checks["raw_rows"]["observed"] == 12 and checks["raw_rows"]["passed"] is None
    assert checks["raw_duplicates"]["passed"] is True
    assert [r["symbol"] for r in result.coverage.collect()] == ["AAA", "BBB.NS", "CCC"]
    assert [r["trade_date"] for r in result.latest.collect()] == [D("2024-02-05"), D("2024-02-02"), D("2024-02-01")]


def test_mart_quality_report_fails_on_broken_marts(bars):
    daily = metrics.with_daily_metrics(bars)
    second_bar = daily.where((F.col("symbol") == "AAA") & (F.col("trade_date") == D("2024-01-25")))
    broken = daily.unionByName(second_bar).withColumn(
        "close_price", F.when(F.col("symbol") == "CCC", None).otherwise(F.col("close_price"))
    )
    rows = {r["check"]: r for r in quality.mart_quality_report(bars, broken, metrics.monthly_aggregates(bars)).collect()}
    assert rows["row_parity"]["passed"] is False and rows["mart_duplicates"]["observed"] == 1
    assert rows["null_closes"]["observed"] == 1
    assert rows["month_coverage"]["passed"] is True
    assert rows["all_checks"]["passed"] is False and rows["all_checks"]["observed"] == 3


def test_strict_verdict_raises_on_a_failed_check():
    rows = [
        {"check": "row_parity", "passed": True},
        {"check": "mart_duplicates", "passed": False},
        {"check": "all_checks", "passed": False},
    ]
    assert quality.log_verdict(rows) is False
    with pytest.raises(AssertionError):
        quality.log_verdict(rows, strict=True)
    assert quality.log_verdict(rows[:1], strict=True) is True
