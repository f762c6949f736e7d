"""Load diagnostics and incremental refresh, against plain recomputation."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest

from conftest import assert_same_rows, data_dir
from test_landing_bruteforce import python_load
from tickmart import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    root = data_dir(request.param)
    files = [r.asDict() for r in spark.read.parquet(f"{root}/landing_files.parquet").collect()]
    lines = [r.asDict() for r in spark.read.parquet(f"{root}/landing_lines.parquet").collect()]
    stored = [r.asDict() for r in spark.read.parquet(f"{root}/price_history.parquet").collect()]
    return root, stored, python_load((files, lines, stored))


def test_late_bars(spark, case):
    root, stored, (*_, new, _) = case
    latest = {}
    for s in stored:
        latest[s["symbol"]] = max(latest.get(s["symbol"], s["trade_date"]), s["trade_date"])
    expected = [
        (t["symbol"], t["trade_date"], t["path"], latest[t["symbol"]])
        for t in new if t["symbol"] in latest and t["trade_date"] < latest[t["symbol"]]
    ]
    assert_same_rows(jobs.late_bars(spark, root).collect(), expected)


def test_snapshot_price_drift(spark, case):
    root, stored, (_, _, accepted, winners, _, _) = case
    kept_stored = {(s["symbol"], s["trade_date"]): s["close_price"] for s in stored}
    expected = []
    for t in accepted:
        key = (t["symbol"], t["trade_date"])
        kept = kept_stored.get(key, winners[key]["close_price"])
        if t["close_price"] != kept:
            ratio = (t["close_price"] / kept).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
            expected.append((t["path"], t["line_no"], t["symbol"], t["trade_date"], kept, t["close_price"], ratio))
    assert_same_rows(jobs.snapshot_price_drift(spark, root).collect(), expected)


def test_mid_month_renames(spark, case):
    root, stored, (*_, new, _) = case
    groups = {}
    for r in list(stored) + new:
        key = (r["symbol"], r["trade_date"].replace(day=1))
        names, bars = groups.get(key, (set(), 0))
        groups[key] = (names | {r["company_name"]}, bars + 1)
    expected = [
        (s, m, sorted(names, key=lambda n: n.encode()), bars)
        for (s, m), (names, bars) in groups.items() if len(names) > 1
    ]
    assert_same_rows(jobs.mid_month_renames(spark, root).collect(), expected)


def _drop_audit(df):
    return df.drop("id", "transformed_at")
