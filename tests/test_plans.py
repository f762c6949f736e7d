"""Plan shape: shuffles, Python evaluation and pushdown of the main queries."""

from __future__ import annotations

import re

from conftest import assert_same_rows, data_dir
from tickmart import jobs, schemas
from tickmart.operators import loading, metrics, reports, restated, revisions
from tickmart.sources import landing, tables


def executed_plan(df) -> str:
    """The plan as it ran, with what adaptive execution changed."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    plan = execution.executedPlan().toString()
    assert "isFinalPlan=false" not in plan
    return plan.split("== Initial Plan ==")[0]


def test_daily_metrics_shuffle_the_bars_once(spark, small):
    bars = tables.price_history(spark, small).select(*schemas.BAR_COLUMNS)
    plan = executed_plan(metrics.with_daily_metrics(bars))
    assert len(re.findall(r"Exchange hashpartitioning\(symbol", plan)) == 1
    assert len(re.findall(r"(?m)^[\s:+\-]*Window \[", plan)) == 1


def test_no_python_evaluation_in_metric_queries(spark, small):
    for job in (jobs.daily_mart, jobs.monthly_mart, jobs.best_days, jobs.sector_rollup,
                jobs.ma_crossovers, jobs.read_landing_csv, jobs.first_write_wins, jobs.load_stats):
        plan = executed_plan(job(spark, small))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_no_unpartitioned_window_over_bars(spark, small):
    for job in (jobs.daily_mart, jobs.latest_price, jobs.ma_crossovers, jobs.daily_returns):
        plan = executed_plan(job(spark, small))
        for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
            assert "symbol" in spec or "_bucket" in spec or "path" in spec, (job.__name__, spec)
        assert "SinglePartition" not in plan, job.__name__


def test_symbol_filter_reaches_the_scan(spark, small):
    plan = tables.price_history(spark, small)
    df = reports.daily_preview(plan)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,^GMX)]" in text
    ranged = reports.price_range(plan)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(symbol,^GMX)" in ranged and "GreaterThanOrEqual(trade_date" in ranged


def test_only_needed_columns_are_read(spark, small):
    text = jobs.best_days(spark, small)._jdf.queryExecution().executedPlan().toString()
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", text).group(1)
    assert "volume" not in schema and "company_name" not in schema and "close_price" in schema


def test_file_names_are_matched_per_file_not_per_line(spark, small):
    files, lines = tables.landing_files(spark, small), tables.landing_lines(spark, small)
    # The verdict reads the files twice: for their headers and for the list.
    for df, scans in ((landing.read_landing_csv(files, lines), 1), (loading.file_status(files, lines), 2)):
        text = df._jdf.queryExecution().optimizedPlan().toString()
        assert text.count(landing.LANDING_PATH) == scans


def test_lines_of_good_files_are_found_without_a_shuffle(spark, small):
    files, lines = tables.landing_files(spark, small), tables.landing_lines(spark, small)
    plan = executed_plan(loading.accepted_rows(files, lines))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_only_rows_of_new_bars_are_put_in_order(spark, small):
    plan = executed_plan(jobs.new_bars(spark, small))
    assert re.search(r"BroadcastHashJoin \[symbol[^\n]*trade_date[^\n]*LeftSemi", plan)


def test_newest_files_are_found_without_moving_the_rows(spark, small):
    files, lines = tables.landing_files(spark, small), tables.landing_lines(spark, small)
    plan = executed_plan(restated.newest_snapshot(loading.accepted_rows(files, lines), files))
    assert "LeftSemi" in plan and not re.search(r"hashpartitioning\(symbol#\d+, path", plan)


def test_headers_are_read_without_splitting_files_into_lines(spark):
    texts = spark.createDataFrame([("/in/landing/a_raw_2024-01-02.csv", None, 4, "a,b\n1,2\n")], "uri string, modified_at timestamp_ntz, size_bytes long, value string")
    files, lines = landing.split_landing_texts(texts, "/in")
    assert "split(" not in files._jdf.queryExecution().optimizedPlan().toString()
    assert files.first()["header"] == "a,b" and [tuple(r) for r in lines.collect()] == [("landing/a_raw_2024-01-02.csv", 1, "1,2")]


def test_revisions_shuffle_the_sightings_once(spark, small):
    files, lines = tables.landing_files(spark, small), tables.landing_lines(spark, small)
    plan = executed_plan(revisions.bar_revisions(loading.accepted_rows(files, lines), files, tables.price_history(spark, small)))
    assert plan.count("Exchange hashpartitioning(symbol") == 1


def test_all_fields_are_checked_when_few_are_kept(spark, small):
    files, lines = tables.landing_files(spark, small), tables.landing_lines(spark, small)
    kept = loading.accepted_rows(files, lines, columns=["path", *schemas.KEY])
    assert kept.columns == ["path", *schemas.KEY]
    assert_same_rows(kept.collect(), loading.accepted_rows(files, lines).select("path", *schemas.KEY).collect())


def test_results_do_not_depend_on_input_partitioning(spark):
    root = data_dir("odd")
    bars = tables.price_history(spark, root)
    shuffled = bars.repartition(7).sortWithinPartitions("volume")
    a = metrics.daily_mart(bars, "2024-01-01 00:00:00").collect()
    b = metrics.daily_mart(shuffled, "2024-01-01 00:00:00").collect()
    assert_same_rows(a, b)
    lines = tables.landing_lines(spark, root)
    files = tables.landing_files(spark, root)
    one = loading.first_write_wins(loading.accepted_rows(files, lines)).collect()
    other = loading.first_write_wins(
        loading.accepted_rows(files.repartition(3), lines.repartition(5).sortWithinPartitions("line"))
    ).collect()
    assert_same_rows(one, other)
