"""Matching of file events with their lines, whichever comes first, across restarts."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cumulus import jobs
from cumulus.sources.report_files import VERSION_KEY
from cumulus.sources.report_lines import parse_report_rows
from cumulus.sources.tables import FEED_TABLES, read_table
from cumulus.streaming import arrivals
from conftest import data_dir
from test_incremental import same_rows


def expected_versions(lines, log):
    """Every version with its lines and status, from collected rows."""
    counts = Counter(tuple(r) for r in lines.select(*VERSION_KEY).collect())
    logged = {tuple(r) for r in log.filter("action IN ('added', 'revised')").select(*VERSION_KEY).collect()}
    status = lambda v: "not_logged" if v not in logged else "complete" if counts[v] else "no_lines"
    return {v: (counts[v], status(v)) for v in logged | counts.keys()}


def test_lines_and_events_wait_for_each_other(spark):
    source = data_dir("sf0.001")
    lines, log = read_table(spark, source, "report_lines"), read_table(spark, source, "file_log")
    feed, out = tempfile.mkdtemp(prefix="cumulus-feed-"), tempfile.mkdtemp(prefix="cumulus-match-")
    # Files are split over three runs, so that headers, other lines and events of one version come apart.
    part = lambda *columns: F.pmod(F.xxhash64(*columns), F.lit(3))
    for run in range(3):
        lines.filter(part("file_name", "line_no") == run).coalesce(1).write.mode("append").parquet(f"{feed}/report_lines.parquet")
        log.filter(part("event_id") == (run + 1) % 3).coalesce(1).write.mode("append").parquet(f"{feed}/file_log.parquet")
        got = jobs.stream_match_file_arrivals(spark, feed, out).collect()
        known_lines, known_log = read_table(spark, feed, "report_lines"), read_table(spark, feed, "file_log")
        assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected_versions(known_lines, known_log)
        assert len(got) == len({tuple(r)[:3] for r in got})
        assert same_rows(arrivals.staged_rows(spark, out), parse_report_rows(known_lines, known_log))
    assert same_rows(arrivals.staged_rows(spark, out), parse_report_rows(lines, log))


@pytest.mark.parametrize("job", [
    jobs.stream_match_file_arrivals, jobs.stream_late_file_alerts, jobs.stream_arrival_monitor, jobs.stream_stage_report_files,
    jobs.stream_refresh_dashboard,
])
def test_small_files_share_a_batch(spark, job):
    """The number of batches grows with the size of the feed, not with its number of files."""
    feed, out = tempfile.mkdtemp(prefix="cumulus-feed-"), tempfile.mkdtemp(prefix="cumulus-batches-")
    for name in FEED_TABLES:
        read_table(spark, data_dir("sf0.001"), name).repartition(4).write.parquet(f"{feed}/{name}.parquet")
    job(spark, feed, out)
    batches = [f for folder, _, files in os.walk(out) if folder.endswith("/commits") for f in files if f.isdigit()]
    assert batches == ["0"]
