"""Trend operators against plain Python on bars made up for the tests, and a crossings stream over several runs."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck
from tickmart import jobs, schemas
from tickmart.operators import peers, revisions, rollups, trends
from tickmart.streaming import crossovers

START = dt.date(2001, 1, 1)


def day(i):
    return START + dt.timedelta(days=i)


def bars(spark, closes: dict[str, list[float]]):
    rows = [(s, day(i), "Company", *[Decimal(f"{c:.4f}")] * 4, 10) for s, series in closes.items() for i, c in enumerate(series)]
    kinds = "symbol string, trade_date date, company_name string, open_price decimal(15,4), high_price decimal(15,4), low_price decimal(15,4), close_price decimal(15,4), volume long"
    return spark.createDataFrame(rows, kinds)


def test_exponential_averages_of_a_long_history(spark):
    """More bars than two blocks, closes of zero among them, equal the recurrence."""
    draw = np.random.default_rng(0)
    closes = np.round(np.abs(np.cumsum(draw.standard_normal(2500))) + 1, 4)
    closes[700:720] = 0
    got = trends.exponential_averages(bars(spark, {"A": closes.tolist(), "B": [13.0, 26.0]})).collect()
    for n in (12, 26):
        mean, want = closes[0], []
        for close in closes:
            mean += (close - mean) * 2 / (n + 1)
            want.append(mean)
        found = [r[f"ema_{n}"] for r in sorted(got, key=lambda r: r["trade_date"]) if r["symbol"] == "A"]
        assert np.allclose(found, want, rtol=1e-10, atol=1e-12)
    assert sorted(r["ema_12"] for r in got if r["symbol"] == "B") == pytest.approx([13, 15])


def test_falls_from_repeated_and_zero_highs(spark):
    table = bars(spark, {"A": [10, 10, 8, 7.9, 7.9, 10, 9, 12, 9.6], "B": [0, 0, 5], "C": [5, 4.0001]})
    got = sorted(tuple(r) for r in trends.fall_and_recovery(table).collect())
    ten, low, high = Decimal("10.0000"), Decimal("7.9000"), Decimal("12.0000")
    assert got == [
        ("A", day(1), ten, day(3), low, day(5), Decimal("21.0000")),
        ("A", day(7), high, day(8), Decimal("9.6000"), None, Decimal("20.0000")),
    ]


def test_peers_across_blocks_equal_single_pairs(spark, monkeypatch):
    """With few symbols a block, pairs within and between blocks give numpy's coefficients; flat series have none."""
    monkeypatch.setattr(peers, "BLOCK_SYMBOLS", 3)
    draw = np.random.default_rng(3)
    market = draw.standard_normal(90)
    closes = {f"S{i}": (100 * np.exp(np.cumsum(0.01 * (market * (i % 4) + draw.standard_normal(90))))).round(4).tolist() for i in range(10)}
    closes |= {"FLAT": [7.0] * 90, "SHORT": closes["S3"][:40]}
    got = {(r["symbol"], r["peer"]): r for r in peers.correlated_symbols(bars(spark, closes), n=4).collect()}
    change = {s: np.diff(c) / np.array(c[:-1]) for s, c in closes.items() if s not in ("FLAT", "SHORT")}
    for one in change:
        best = sorted(((round(np.corrcoef(change[one], change[o])[0, 1], 6), o) for o in change if o != one), key=lambda x: (-x[0], x[1]))[:4]
        assert [(o, rank) for rank, (_, o) in enumerate(best, 1)] == sorted(((p, r["rank"]) for (s, p), r in got.items() if s == one), key=lambda x: x[1])
        assert all(got[one, o]["correlation"] == pytest.approx(value, abs=1e-6) and got[one, o]["common_days"] == 89 for value, o in best)
    assert not {"FLAT", "SHORT"} & {s for pair in got for s in pair}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_return_bands_lie_within_a_hundredth_of_their_rank(spark, scale):
    root = data_dir(scale)
    want = {(s, y): np.array(r) for s, y, r in duck(root).execute(rollups.BANDED_RETURNS_SQL).fetchall()}
    got = jobs.return_bands(spark, root).collect()
    assert len(got) == len(want)
    for row in got:
        returns = want[row["sector"], row["year"]]
        assert row["returns"] == len(returns)
        for name, share in rollups.BANDS.items():
            slack = abs(row[name]) * 1e-9
            assert np.mean(returns < row[name] - slack) <= share + 0.01 and np.mean(returns <= row[name] + slack) >= share - 0.01


def test_operators_give_no_rows_without_bars(spark):
    none = bars(spark, {"A": [1.0]}).limit(0)
    listings = spark.createDataFrame([("A", "X", None)], "ticker string, exchange string, sector string")
    for found in (trends.exponential_averages(none), trends.fall_and_recovery(none), trends.sector_index(none, listings), rollups.market_cube(none, listings), peers.correlated_symbols(none)):
        assert found.count() == 0


def test_values_that_come_back_open_a_new_revision(spark):
    """Made-up sightings of one bar: two values by turns, the stored one first on its day."""
    stored = bars(spark, {"A": [1.0]}).withColumn("ingested_at", F.lit(dt.datetime(2001, 1, 5, 9)))
    seen = [("b", day(4), 2.0), ("c", day(6), 2.0), ("a", day(8), 2.0), ("d", day(10), 1.0), ("e", day(12), 1.0)]
    rows = None
    for path, _, close in seen:
        one = bars(spark, {"A": [close]}).withColumns({"path": F.lit(path), "line_no": F.lit(1)})
        rows = one if rows is None else rows.union(one)
    files = spark.createDataFrame([(p, d) for p, d, _ in seen], "path string, run_date date")
    found = revisions.bar_revisions(rows, files, stored)
    spans = sorted((r["valid_from"], r["valid_to"], float(r["close_price"])) for r in found.collect())
    assert spans == [(day(4), day(5), 1.0), (day(6), day(9), 2.0), (day(10), None, 1.0)]
    known = {r["run_date"]: float(r["close_price"]) for r in revisions.bar_known_at_run(found, files).collect()}
    assert known == {day(4): 1.0, day(6): 2.0, day(8): 2.0, day(10): 1.0, day(12): 1.0}


def land(folder, symbol, run, closes):
    """Write a made-up landing file, modified on its run day."""
    path = f"{folder}/landing/feed00001/{symbol}_raw_{day(run)}.csv"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as out:
        out.write(",".join(schemas.LANDING_COLUMNS) + "\n")
        out.writelines(f"{day(i)},{symbol},Made Up,{c},{c},{c},{c},5\n" for i, c in enumerate(closes))
    at = dt.datetime.combine(day(run), dt.time(12), dt.timezone.utc).timestamp()
    os.utime(path, (at, at))


def test_crossings_are_reported_once_across_runs(spark, scratch):
    closes = [50 + 20 * np.sin(i / 9).round(2) for i in range(160)]
    stored = bars(spark, {"AA": closes[:60]})

    def run(state):
        return sorted(tuple(r) for r in crossovers.live_crossovers(spark, scratch, stored, f"{scratch}/{state}").collect())

    land(scratch, "AA", 100, closes[:100])
    land(scratch, "NEW", 100, closes[:100])
    first = run("steps")
    assert first and {r[0] for r in first} == {"AA"} and all(r[1] >= day(60) for r in first)
    assert run("steps") == first  # nothing landed since
    land(scratch, "AA", 160, closes)
    land(scratch, "NEW", 160, closes)
    later = run("steps")
    assert set(first) < set(later) and len({r[:2] for r in later}) == len(later)
    assert all(r[1] >= day(100) for r in later if r[0] == "NEW") and {r[0] for r in later} == {"AA", "NEW"}
    assert run("at-once") == later
    files = spark.createDataFrame([("x", dt.datetime(2001, 1, 1))], "path string, modified_at timestamp")
    rows = spark.createDataFrame([], "path string, line_no int, symbol string, trade_date date, close_price decimal(15,4)")
    assert crossovers.news(rows, files, spark.createDataFrame([], "symbol string, mark date"))[0].count() == 0
