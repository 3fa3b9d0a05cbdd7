"""Incremental, streaming and publishing jobs end where a full rebuild ends, and reruns change nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cumulus import jobs
from cumulus.sources import sinks
from cumulus.sources.tables import FEED_TABLES
from cumulus.streaming import feed_stream
from conftest import data_dir


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    """Streams take many batches here, however small the files."""
    monkeypatch.setattr(feed_stream, "BATCH_SIZE", 1)


@pytest.fixture(scope="module")
def split_feed(spark):
    """The sf0.01 feed with its arrival log stored as six part files in fetched_at order."""
    src = data_dir("sf0.01")
    dst = tempfile.mkdtemp(prefix="cumulus-feed-")
    for name in FEED_TABLES:
        if name != "file_log":
            spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{dst}/{name}.parquet")
    log = spark.read.parquet(f"{src}/file_log.parquet")
    cuts = log.approxQuantile("event_id", [i / 6 for i in range(1, 6)], 0.0)
    bounds = [float("-inf"), *cuts, float("inf")]
    for lo, hi in zip(bounds, bounds[1:]):
        part = log.filter((F.col("event_id") > lo) & (F.col("event_id") <= hi))
        part.coalesce(1).write.mode("append").parquet(f"{dst}/file_log.parquet")
    return dst


def test_split_feed_has_several_files(split_feed):
    parts = [f for f in os.listdir(f"{split_feed}/file_log.parquet") if f.endswith(".parquet")]
    assert len(parts) >= 5


class Stopped(Exception):
    """Stands for a cluster that goes away in the middle of a batch."""


@pytest.mark.parametrize("job", [jobs.stream_refresh_dashboard, jobs.stream_arrival_monitor])
def test_stream_stopped_before_each_publish_step_loses_nothing(spark, sf001, job, monkeypatch):
    want = job(spark, sf001, tempfile.mkdtemp(prefix="cumulus-clean-"))
    make_current, out, step = sinks.make_current, tempfile.mkdtemp(prefix="cumulus-stopped-"), 0
    while True:
        seen = []

        def stop_at_step(*args):
            seen.append(args)
            if len(seen) > step:
                raise Stopped
            make_current(*args)

        monkeypatch.setattr(sinks, "make_current", stop_at_step)
        try:
            got = job(spark, sf001, out)
            break
        except Exception as stopped:
            assert "Stopped" in str(stopped)
        step += 1
    assert step > 1
    assert same_rows(got, want)


def test_stream_stage_equals_parse(spark, split_feed):
    out = tempfile.mkdtemp(prefix="cumulus-stage-")
    staged = jobs.stream_stage_report_files(spark, split_feed, out)
    assert same_rows(staged, jobs.parse_report_rows(spark, split_feed))


def test_stream_alerts_once_across_restarts(spark, split_feed):
    out = tempfile.mkdtemp(prefix="cumulus-alerts-")
    first = jobs.stream_late_file_alerts(spark, split_feed, out)
    expected = jobs.late_report_files(spark, split_feed)
    assert same_rows(first, expected)
    second = jobs.stream_late_file_alerts(spark, split_feed, out)
    assert second.count() == expected.count()


def test_stream_arrival_monitor_counts(spark, split_feed):
    out = tempfile.mkdtemp(prefix="cumulus-monitor-")
    got = jobs.stream_arrival_monitor(spark, split_feed, out)
    log = spark.read.parquet(f"{split_feed}/file_log.parquet").select("source", "file_name", "fetched_at", "action").distinct()
    hour = F.date_trunc("hour", F.col("fetched_at"))
    events = log.groupBy("source", hour.alias("Hour")).agg(
        *[F.count(F.when(F.col("action") == a, 1)).alias(a.capitalize()) for a in ("added", "revised", "removed")]
    )
    keys = log.select("source", "file_name", "fetched_at").distinct()
    lines = (
        spark.read.parquet(f"{split_feed}/report_lines.parquet").join(keys, ["source", "file_name", "fetched_at"])
        .groupBy("source", hour.alias("Hour")).agg(F.count(F.lit(1)).alias("Lines"))
    )
    want = events.join(lines, ["source", "Hour"], "left").select(
        "source", "Hour", "Added", "Revised", "Removed", F.coalesce("Lines", F.lit(0)).cast("bigint").alias("Lines")
    )
    assert same_rows(got, want)


def test_upsert_merges_to_rebuild(spark, sf001):
    state = tempfile.mkdtemp(prefix="cumulus-merge-")
    merged = jobs.upsert_country_daily(spark, sf001, state)
    full = jobs.country_daily_series(spark, sf001)
    assert same_rows(merged, full)
    assert same_rows(jobs.upsert_country_daily(spark, sf001, state), full)


def test_upsert_from_early_start(spark, sf001):
    state = tempfile.mkdtemp(prefix="cumulus-merge-")
    start = spark.read.parquet(f"{sf001}/file_log.parquet").select(F.min("fetched_at")).first()[0]
    assert same_rows(jobs.upsert_country_daily(spark, sf001, state, start=start), jobs.country_daily_series(spark, sf001))


def test_csv_keeps_edge_spaces_and_empty_strings(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="cumulus-csv-"), "labels")
    labels = spark.createDataFrame([(1, " A "), (2, ""), (3, None), (4, 'say "hi", twice')], "n int, label string")
    sinks.write_csv(labels, path)
    assert same_rows(sinks.read_csv(spark, path, labels.schema), labels)
