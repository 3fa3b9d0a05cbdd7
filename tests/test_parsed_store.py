"""The stored parsed reports stay equal to parsing everything, whatever arrives and wherever a run stops."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from cumulus import jobs
from cumulus.sources import parsed_store, sinks
from cumulus.sources.report_lines import parse_report_rows
from cumulus.sources.tables import read_table
from conftest import data_dir
from test_incremental import Stopped, same_rows


@pytest.fixture(scope="module")
def feed(spark):
    folder = data_dir("sf0.001")
    return read_table(spark, folder, "report_lines"), read_table(spark, folder, "file_log")


def partition_files(root):
    """The data files of each report date."""
    table = f"{root}/{parsed_store.TABLE}"
    return {d: sorted(os.listdir(f"{table}/{d}")) for d in os.listdir(table) if d.startswith("report_date=")}


def test_growing_log_ends_in_the_same_table(spark, feed):
    lines, log = feed
    root = tempfile.mkdtemp(prefix="cumulus-parsed-")
    events = [r[0] for r in log.select("event_id").distinct().collect()]
    random.Random(3).shuffle(events)  # events of any age, in any order
    for part in (0.5, 0.9, 0.98, 1.0):
        known = log.filter(F.col("event_id").isin(events[:int(part * len(events))]))
        stored = parsed_store.refresh_parsed_reports(spark, lines, known, root)
        assert same_rows(stored, parse_report_rows(lines, known))
    before = partition_files(root)
    assert same_rows(parsed_store.refresh_parsed_reports(spark, lines, log, root), stored)
    assert partition_files(root) == before


def test_only_changed_dates_are_replaced_and_empty_ones_removed(spark, feed):
    lines, log = feed
    root = tempfile.mkdtemp(prefix="cumulus-parsed-")
    parsed_store.refresh_parsed_reports(spark, lines, log, root)
    before = partition_files(root)
    file = jobs.report_files.current_report_versions(log).orderBy("report_date").first()
    removal = spark.createDataFrame(
        [(10**9, source, file["file_name"], "removed") for source in {r[0] for r in log.select("source").distinct().collect()}],
        "event_id bigint, source string, file_name string, action string",
    ).withColumn("fetched_at", F.lit("2030-01-01").cast("timestamp"))
    shorter = log.unionByName(removal)
    stored = parsed_store.refresh_parsed_reports(spark, lines, shorter, root)
    assert same_rows(stored, parse_report_rows(lines, shorter))
    gone = f"report_date={file['report_date']}"
    assert gone in before and partition_files(root) == {d: f for d, f in before.items() if d != gone}


@pytest.mark.parametrize("step", [0, 2])
def test_stopped_run_is_made_good(spark, feed, step, monkeypatch):
    lines, log = feed
    root = tempfile.mkdtemp(prefix="cumulus-parsed-")
    early = log.filter(F.col("event_id") % 7 != 0)
    parsed_store.refresh_parsed_reports(spark, lines, early, root)
    left = [step]

    def stopping(function):
        def run(*args):
            if not left[0]:
                raise Stopped
            left[0] -= 1
            return function(*args)
        return run

    with monkeypatch.context() as m:
        m.setattr(sinks, "_move_in", stopping(sinks._move_in))
        m.setattr(sinks, "make_current", stopping(sinks.make_current))
        with pytest.raises(Stopped):
            parsed_store.refresh_parsed_reports(spark, lines, log, root)
    assert same_rows(parsed_store.refresh_parsed_reports(spark, lines, log, root), parse_report_rows(lines, log))


def test_late_and_changed_line_files_are_noticed(spark, feed):
    lines, log = feed
    folder, root = tempfile.mkdtemp(prefix="cumulus-feed-"), tempfile.mkdtemp(prefix="cumulus-parsed-")
    path = f"{folder}/report_lines.parquet"
    refresh = lambda: parsed_store.refresh_parsed_reports(spark, spark.read.parquet(path), log, root, {parsed_store.LINES: path})
    late = F.col("line_no") % 5 == 3
    lines.filter(~late).coalesce(1).write.parquet(path)
    assert same_rows(refresh(), parse_report_rows(lines.filter(~late), log))
    lines.filter(late).coalesce(1).write.mode("append").parquet(path)
    assert same_rows(refresh(), parse_report_rows(lines, log))
    lines.filter("line_no < 4").coalesce(1).write.mode("overwrite").parquet(path)
    assert same_rows(refresh(), parse_report_rows(lines.filter("line_no < 4"), log))


def test_query_counts_files_and_lines(spark, odd):
    log = read_table(spark, odd, "file_log")
    rows = {r.report_date: r for r in jobs.store_parsed_reports(spark, odd).collect()}
    files = jobs.report_files.current_report_versions(log).groupBy("report_date").count().collect()
    assert {r[0]: r[1] for r in files} == {d: r.Files for d, r in rows.items()}
    assert sum(r.Lines for r in rows.values()) == parse_report_rows(read_table(spark, odd, "report_lines"), log).count()


def test_other_jobs_do_not_read_the_lines(spark, sf001):
    jobs.store_parsed_reports(spark, sf001)
    for job in (jobs.parse_report_rows, jobs.clean_daily_reports, jobs.province_daily_series, jobs.rolling_week_new_cases):
        assert not [f for f in job(spark, sf001).inputFiles() if "report_lines" in f]
