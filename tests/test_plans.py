"""Physical plans: no Python in the core pipeline, broadcast lookups, pushed filters and pruned scans."""

from __future__ import annotations

from cumulus import jobs
from conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_tables_stay_in_the_jvm(spark):
    d = jobs.Dashboard.load(spark, data_dir("sf0.001"))
    for name in ("cleaned", "daily", "latest", "totals"):
        plan = plan_of(getattr(d, name)())
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_lookups_are_broadcast(spark):
    plan = plan_of(jobs.clean_daily_reports(spark, data_dir("sf0.001")))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_line_scan_is_pruned_and_filtered(spark):
    from cumulus.sources.report_lines import quarantine_bad_report_rows
    from cumulus.sources.tables import Feed
    feed = Feed.load(spark, data_dir("sf0.001"))
    plan = plan_of(quarantine_bad_report_rows(feed.report_lines, feed.file_log))
    assert "PushedFilters: [IsNotNull(line_no), IsNotNull(line), GreaterThan(line_no,1)" in plan or "GreaterThan(line_no,1)" in plan
    geo = jobs.build_geo_lookup(spark, data_dir("sf0.001"))
    gplan = plan_of(geo)
    assert "ReadSchema: struct<uid" not in gplan and "fips" not in gplan


def test_per_country_window_is_one_exchange(spark):
    plan = plan_of(jobs.Dashboard.load(spark, data_dir("sf0.001")).latest())
    assert plan.count("Window") >= 1
    assert "SortAggregate(key=[Country_Region" not in plan
    assert "SortAggregate(key=[source" not in plan
