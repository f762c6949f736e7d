"""Data-quality checks on the raw table and the marts.

Each check is a one-row DataFrame ``(check, observed, expected, passed)``.
Counts are single aggregates (one pass, partial aggregation); duplicate-key
checks group by the key. The mart report computes all its figures with one
aggregate per table and expands them into check rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.functions.dates import month_start

log = logging.getLogger(__name__)

CHECK_COLUMNS = ["check", "observed", "expected", "passed"]


def _check(stats: DataFrame, name: str, observed: Column, expected: Column | None) -> DataFrame:
    observed = observed.cast("long")
    if expected is None:
        return stats.select(
            F.lit(name).alias("check"),
            observed.alias("observed"),
            F.lit(None).cast("long").alias("expected"),
            F.lit(True).alias("passed"),
        )
    expected = expected.cast("long")
    return stats.select(
        F.lit(name).alias("check"),
        observed.alias("observed"),
        expected.alias("expected"),
        F.coalesce(observed == expected, F.lit(False)).alias("passed"),
    )


def _duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """One row: the number of keys that occur more than once (not surplus rows)."""
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("dups"))
    )


def _pair(left: DataFrame, left_count: Column, right: DataFrame, right_count: Column) -> DataFrame:
    """One row ``a, b`` from two one-row aggregates, by union then sum."""
    a = left.agg(left_count.cast("long").alias("a")).withColumn("b", F.lit(0).cast("long"))
    b = right.agg(right_count.cast("long").alias("b")).withColumn("a", F.lit(0).cast("long"))
    return a.unionByName(b).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))


def check_raw_nulls(bars: DataFrame) -> DataFrame:
    stats = bars.agg(
        F.count_if(
            F.col("trade_date").isNull() | F.col("symbol").isNull() | F.col("close_price").isNull()
        ).alias("n")
    )
    return _check(stats, "raw_nulls", F.col("n"), F.lit(0))


def check_raw_duplicates(bars: DataFrame) -> DataFrame:
    return _check(_duplicate_keys(bars, ["symbol", "trade_date"]), "raw_duplicates", F.col("dups"), F.lit(0))


def check_row_parity(bars: DataFrame, daily: DataFrame) -> DataFrame:
    stats = _pair(bars, F.count(F.lit(1)), daily, F.count(F.lit(1)))
    return _check(stats, "row_parity", F.col("b"), F.col("a"))


def check_null_dates(daily: DataFrame) -> DataFrame:
    stats = daily.agg(F.count_if(F.col("trade_date").isNull()).alias("n"))
    return _check(stats, "null_dates", F.col("n"), F.lit(0))


def check_null_closes(daily: DataFrame) -> DataFrame:
    stats = daily.agg(F.count_if(F.col("close_price").isNull()).alias("n"))
    return _check(stats, "null_closes", F.col("n"), F.lit(0))


def check_null_returns(bars: DataFrame, daily: DataFrame) -> DataFrame:
    """NULL returns against distinct raw symbols; only the totals are compared."""
    stats = _pair(
        daily,
        F.count_if(F.col("daily_return_pct").isNull()),
        bars.select("symbol").distinct(),
        F.count(F.lit(1)),
    )
    return _check(stats, "null_returns", F.col("a"), F.col("b"))


def check_month_coverage(monthly: DataFrame) -> DataFrame:
    """Distinct months in the monthly mart; informational, always passes."""
    stats = monthly.select("month_start").distinct().agg(F.count(F.lit(1)).alias("n"))
    return _check(stats, "month_coverage", F.col("n"), None)


def check_mart_duplicates(daily: DataFrame) -> DataFrame:
    return _check(_duplicate_keys(daily, ["symbol", "trade_date"]), "mart_duplicates", F.col("dups"), F.lit(0))


def month_keys(bars: DataFrame) -> DataFrame:
    """The (symbol, month_start) groups of bars, i.e. the monthly mart's keys."""
    return bars.select("symbol", month_start(F.col("trade_date")).alias("month_start")).distinct()


def raw_quality_report(bars: DataFrame) -> DataFrame:
    """Post-load verification: row count, null and duplicate checks; no verdict."""
    rows = _check(bars.agg(F.count(F.lit(1)).alias("n")), "raw_rows", F.col("n"), None).withColumn(
        "passed", F.lit(None).cast("boolean")
    )
    return rows.unionByName(check_raw_nulls(bars)).unionByName(check_raw_duplicates(bars))


@dataclass
class RawVerification:
    """Post-load verification of the raw table, as three DataFrames."""

    checks: DataFrame
    coverage: DataFrame
    latest: DataFrame


def verify_raw(bars: DataFrame, symbol: str = "^GMX", n: int = 3) -> RawVerification:
    """Checks, per-symbol coverage and one symbol's newest bars; logs the bounded parts.

    The check rows (three) and the newest bars (``n``) are logged; coverage has
    one row per symbol and company, so it is returned rather than logged.
    No verdict is given and nothing fails.
    """
    from tickmart.operators import reports

    result = RawVerification(
        checks=raw_quality_report(bars),
        coverage=reports.symbol_coverage(bars),
        latest=reports.latest_bars(bars, symbol, n),
    )
    for row in result.checks.collect():
        log.info("raw check: %s", row.asDict())
    log.info("coverage: %d symbols and companies", result.coverage.count())
    for row in result.latest.collect():
        log.info("latest %s bar: %s", symbol, row.asDict())
    return result


def _one_row(parts: list[DataFrame]) -> DataFrame:
    """One row holding every column of several one-row aggregates (union, then sum)."""
    names = [c for part in parts for c in part.columns]
    aligned = [
        part.select(*[(F.col(c) if c in part.columns else F.lit(0)).cast("long").alias(c) for c in names])
        for part in parts
    ]
    out = aligned[0]
    for part in aligned[1:]:
        out = out.unionByName(part)
    return out.agg(*[F.sum(c).alias(c) for c in names])


def mart_quality_report(bars: DataFrame, daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Six mart checks, then ``all_checks``: how many passed and the verdict.

    Each table is read once: one aggregate over the raw table (rows and
    distinct symbols), one over the daily mart (rows and NULL counts), one
    for its repeated keys and one for the monthly mart's months.
    """
    per_symbol = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    stats = _one_row([
        per_symbol.agg(F.sum("n").alias("raw_rows"), F.count(F.lit(1)).alias("symbols")),
        daily.agg(
            F.count(F.lit(1)).alias("mart_rows"),
            F.count_if(F.col("trade_date").isNull()).alias("null_dates"),
            F.count_if(F.col("close_price").isNull()).alias("null_closes"),
            F.count_if(F.col("daily_return_pct").isNull()).alias("null_returns"),
        ),
        monthly.select("month_start").distinct().agg(F.count(F.lit(1)).alias("months")),
        _duplicate_keys(daily, ["symbol", "trade_date"]),
    ])
    specs = [
        ("row_parity", "mart_rows", F.col("raw_rows")),
        ("null_dates", "null_dates", F.lit(0)),
        ("null_closes", "null_closes", F.lit(0)),
        ("null_returns", "null_returns", F.col("symbols")),
        ("month_coverage", "months", None),
        ("mart_duplicates", "dups", F.lit(0)),
    ]
    rows = []
    for name, observed, expected in specs:
        obs = F.col(observed).cast("long")
        if expected is None:
            exp, passed = F.lit(None).cast("long"), F.lit(True)
        else:
            exp = expected.cast("long")
            passed = F.coalesce(obs == exp, F.lit(False))
        rows.append(F.struct(F.lit(name).alias("check"), obs.alias("observed"), exp.alias("expected"), passed.alias("passed")))
    checks = stats.select(F.explode(F.array(*rows)).alias("c")).select("c.*")
    verdict = checks.agg(
        F.lit("all_checks").alias("check"),
        F.count_if("passed").cast("long").alias("observed"),
        F.lit(6).cast("long").alias("expected"),
        F.coalesce(F.bool_and("passed"), F.lit(True)).alias("passed"),
    )
    return checks.unionByName(verdict)


def log_verdict(report_rows: list, strict: bool = False) -> bool:
    """Log pass and fail counts of collected check rows; raise when strict."""
    checks = [r for r in report_rows if r["check"] != "all_checks"]
    passed = sum(1 for r in checks if r["passed"])
    failed = [r["check"] for r in checks if r["passed"] is False]
    log.info("quality checks: %d passed, %d failed %s", passed, len(failed), failed)
    if failed and strict:
        raise AssertionError(f"quality checks failed: {failed}")
    return not failed


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``price_history``, used by the tests. The daily
# mart has one row per raw row, so its counts are the raw table's.
# ---------------------------------------------------------------------------

CHECK_RAW_NULLS_SQL = """
SELECT 'raw_nulls' AS "check", count(*) FILTER (WHERE trade_date IS NULL OR symbol IS NULL OR close_price IS NULL) AS observed,
  CAST(0 AS BIGINT) AS expected,
  count(*) FILTER (WHERE trade_date IS NULL OR symbol IS NULL OR close_price IS NULL) = 0 AS passed
FROM price_history
"""

CHECK_RAW_DUPLICATES_SQL = """
SELECT 'raw_duplicates' AS "check", count(*) AS observed, CAST(0 AS BIGINT) AS expected, count(*) = 0 AS passed
FROM (SELECT symbol, trade_date FROM price_history GROUP BY 1, 2 HAVING count(*) > 1)
"""

CHECK_MART_DUPLICATES_SQL = CHECK_RAW_DUPLICATES_SQL.replace("'raw_duplicates'", "'mart_duplicates'")

CHECK_ROW_PARITY_SQL = """
SELECT 'row_parity' AS "check", count(*) AS observed, count(*) AS expected, true AS passed FROM price_history
"""

CHECK_NULL_DATES_SQL = """
SELECT 'null_dates' AS "check", count(*) FILTER (WHERE trade_date IS NULL) AS observed, CAST(0 AS BIGINT) AS expected,
  count(*) FILTER (WHERE trade_date IS NULL) = 0 AS passed FROM price_history
"""

CHECK_NULL_CLOSES_SQL = """
SELECT 'null_closes' AS "check", count(*) FILTER (WHERE close_price IS NULL) AS observed, CAST(0 AS BIGINT) AS expected,
  count(*) FILTER (WHERE close_price IS NULL) = 0 AS passed FROM price_history
"""

CHECK_NULL_RETURNS_SQL = """
WITH r AS (SELECT lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS p FROM price_history)
SELECT 'null_returns' AS "check", (SELECT count(*) FROM r WHERE p IS NULL) AS observed,
  (SELECT count(DISTINCT symbol) FROM price_history) AS expected,
  (SELECT count(*) FROM r WHERE p IS NULL) = (SELECT count(DISTINCT symbol) FROM price_history) AS passed
"""

CHECK_MONTH_COVERAGE_SQL = """
SELECT 'month_coverage' AS "check", count(DISTINCT date_trunc('month', trade_date)) AS observed,
  CAST(NULL AS BIGINT) AS expected, true AS passed FROM price_history
"""

RAW_QUALITY_REPORT_SQL = f"""
SELECT 'raw_rows' AS "check", count(*) AS observed, CAST(NULL AS BIGINT) AS expected, CAST(NULL AS BOOLEAN) AS passed
FROM price_history
UNION ALL ({CHECK_RAW_NULLS_SQL})
UNION ALL ({CHECK_RAW_DUPLICATES_SQL})
"""

_MART_CHECKS_SQL = f"""
({CHECK_ROW_PARITY_SQL}) UNION ALL ({CHECK_NULL_DATES_SQL}) UNION ALL ({CHECK_NULL_CLOSES_SQL})
UNION ALL ({CHECK_NULL_RETURNS_SQL}) UNION ALL ({CHECK_MONTH_COVERAGE_SQL})
UNION ALL ({CHECK_MART_DUPLICATES_SQL})
"""

MART_QUALITY_REPORT_SQL = f"""
WITH c AS ({_MART_CHECKS_SQL})
SELECT * FROM c
UNION ALL
SELECT 'all_checks', count(*) FILTER (WHERE passed), CAST(6 AS BIGINT), bool_and(passed) FROM c
"""
