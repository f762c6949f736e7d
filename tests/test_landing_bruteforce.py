"""The landing chain against a plain-Python re-implementation over the same rows."""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from conftest import assert_same_rows, data_dir
from tickmart import jobs
from tickmart.sources import landing

REQUIRED = ["date", "ticker", "company", "open", "high", "low", "close", "volume"]
DATE_TEXT = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$")
NAME = re.compile(r"^.*_raw_.*\.csv$")


def py_fields(line: str) -> list[str]:
    return next(csv.reader([line])) if line else [""]


def py_price(text):
    if text is None:
        return None
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not value.is_finite():
        return None
    value = value.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal("100000000000") else None


def py_volume(text):
    if text is None:
        return None
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not value.is_finite():
        return None
    whole = int(value.to_integral_value(rounding=ROUND_DOWN))
    return whole if -(2**63) <= whole < 2**63 else None


def py_date(text):
    if text is None or not DATE_TEXT.match(text):
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


def python_load(root_rows, with_typed=False):
    files, lines, stored = root_rows
    listed = {
        f["path"]: f for f in files
        if f["size_bytes"] != 0 and NAME.match(f["path"].rsplit("/", 1)[-1])
    }
    parsed, typed, status = [], [], {}
    by_path: dict[str, list] = {}
    for ln in lines:
        if ln["path"] in listed:
            by_path.setdefault(ln["path"], []).append(ln)
    for path, f in listed.items():
        names = f["header"].split(",")
        missing = [c for c in REQUIRED if c not in names]
        rows = sorted(by_path.get(path, []), key=lambda r: r["line_no"])
        bad = 0
        for r in rows:
            fields = py_fields(r["line"])
            values = {}
            for c in REQUIRED:
                if c in names and names.index(c) < len(fields) and fields[names.index(c)] != "":
                    values[c] = fields[names.index(c)]
                else:
                    values[c] = None
            parsed.append((path, r["line_no"], *[values[c] for c in REQUIRED], len(fields), len(names)))
            if missing:
                continue
            t = dict(
                path=path, line_no=r["line_no"], symbol=values["ticker"], trade_date=py_date(values["date"]),
                company_name=values["company"], open_price=py_price(values["open"]),
                high_price=py_price(values["high"]), low_price=py_price(values["low"]),
                close_price=py_price(values["close"]), volume=py_volume(values["volume"]),
            )
            rules = ["fields"] if len(fields) != len(names) else []
            rules += [f"null:{c}" for c in ["trade_date", "symbol", "company_name", "open_price",
                                             "high_price", "low_price", "close_price", "volume"] if t[c] is None]
            rules += ["length:symbol"] if len(t["symbol"] or "") > 20 else []
            rules += ["length:company_name"] if len(t["company_name"] or "") > 150 else []
            t["violations"] = rules
            bad += bool(rules)
            typed.append(t)
        reason = "missing columns" if missing else ("bad rows" if bad else None)
        first = rows[0] if rows else None
        ticker = None
        if first is not None and not missing:
            ticker = next(t["symbol"] for t in typed if t["path"] == path and t["line_no"] == first["line_no"])
        status[path] = dict(accepted=reason is None, reason=reason, bad_rows=0 if missing else bad,
                            ticker=ticker, lines=len(rows))
    accepted = [t for t in typed if status[t["path"]]["accepted"]]
    winners = {}
    for t in sorted(accepted, key=lambda t: (t["path"].encode(), t["line_no"])):
        winners.setdefault((t["symbol"], t["trade_date"]), t)
    keys = {(s["symbol"], s["trade_date"]) for s in stored}
    new = [t for k, t in winners.items() if k not in keys]
    inserted = {}
    for t in new:
        inserted[t["path"]] = inserted.get(t["path"], 0) + 1
    stats = [
        (p, s["ticker"], inserted.get(p, 0) if s["accepted"] else 0,
         (s["lines"] - inserted.get(p, 0)) if s["accepted"] else 0)
        for p, s in status.items()
    ]
    if with_typed:
        return parsed, status, accepted, winners, new, stats, typed
    return parsed, status, accepted, winners, new, stats


BAR = ["path", "line_no", "symbol", "trade_date", "company_name", "open_price", "high_price",
       "low_price", "close_price", "volume"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    root = data_dir(request.param)
    files = [r.asDict() for r in spark.read.parquet(f"{root}/landing_files.parquet").collect()]
    lines = [r.asDict() for r in spark.read.parquet(f"{root}/landing_lines.parquet").collect()]
    stored = [r.asDict() for r in spark.read.parquet(f"{root}/price_history.parquet")
              .select("symbol", "trade_date").collect()]
    return root, python_load((files, lines, stored))


def test_read_landing_csv(spark, case):
    root, (parsed, *_) = case
    assert_same_rows(jobs.read_landing_csv(spark, root).collect(), parsed)


def test_reject_bad_files(spark, case):
    root, (_, status, *_) = case
    expected = [(p, s["accepted"], s["reason"], s["bad_rows"]) for p, s in status.items()]
    assert_same_rows(jobs.reject_bad_files(spark, root).collect(), expected)


def test_union_snapshots(spark, case):
    root, (_, _, accepted, *_) = case
    assert_same_rows(jobs.union_snapshots(spark, root).collect(), [tuple(t[c] for c in BAR) for t in accepted])


def test_first_write_wins(spark, case):
    root, (_, _, _, winners, *_) = case
    expected = [tuple(t[c] for c in BAR) for t in winners.values()]
    assert_same_rows(jobs.first_write_wins(spark, root).collect(), expected)


def test_new_bars(spark, case):
    root, (*_, new, _) = case
    assert_same_rows(jobs.new_bars(spark, root).collect(), [tuple(t[c] for c in BAR) for t in new])


def test_load_stats(spark, case):
    root, (*_, stats) = case
    assert_same_rows(jobs.load_stats(spark, root).collect(), stats)


def test_check_constraints_lists_each_bad_line(spark, case):
    root, (_, status, *_) = case
    got = jobs.check_constraints(spark, root).collect()
    per_file = {}
    for r in got:
        assert len(r["violations"]) > 0
        per_file[r["path"]] = per_file.get(r["path"], 0) + 1
    expected = {p: s["bad_rows"] for p, s in status.items() if s["reason"] == "bad rows"}
    assert per_file == expected


def test_check_constraints_rules_per_line(spark, case):
    root, _ = case
    files = [r.asDict() for r in spark.read.parquet(f"{root}/landing_files.parquet").collect()]
    lines = [r.asDict() for r in spark.read.parquet(f"{root}/landing_lines.parquet").collect()]
    _, _, _, _, _, _, typed = python_load((files, lines, []), with_typed=True)
    expected = [(t["path"], t["line_no"], t["violations"]) for t in typed if t["violations"]]
    assert_same_rows(jobs.check_constraints(spark, root).collect(), expected)


def test_only_quoted_lines_pay_for_quotes(spark):
    # Made-up file: the plan unquotes fields in one place, not once per column.
    header = "date,ticker,company,open,high,low,close,volume"
    files = spark.createDataFrame([("landing/a/X_raw_2026-01-09.csv", 9, header)], "path string, size_bytes long, header string")
    rows = ['2026-01-08,X,"A ""B"", C",1,2,1,2,5', "2026-01-09,X,,1,2,1,2,5"]
    lines = spark.createDataFrame([(files.first()["path"], i, line) for i, line in enumerate(rows, 1)], "path string, line_no int, line string")
    parsed = landing.read_landing_csv(files, lines)
    assert [r["company"] for r in parsed.orderBy("line_no").collect()] == ['A "B", C', None]
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(") == 1
