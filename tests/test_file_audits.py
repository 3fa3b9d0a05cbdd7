"""File audits without reference SQL against a brute force that parses each version with Python's csv module."""

from __future__ import annotations

import csv
import re

import pandas as pd
import pytest

from cumulus import jobs
from conftest import data_dir

TOKENS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>", "#N/A", "#NA"}
COUNT = re.compile(r"[+-]?[0-9]+(\.0*)?")


def count_of(cell):
    if cell is None or cell in TOKENS or not COUNT.fullmatch(cell):
        return None
    value = int(cell.split(".")[0])
    return value if -2**63 <= value < 2**63 else None


def version_totals(lines: pd.DataFrame):
    """(source, file_name, fetched_at) -> (confirmed sum, deaths sum, data rows)."""
    out = {}
    for key, g in lines.groupby(["source", "file_name", "fetched_at"]):
        g = g.sort_values("line_no")
        head = g[g["line_no"] == 1]["line"]
        if head.empty:
            continue
        names = next(csv.reader([head.iloc[0].removeprefix("﻿")]))
        pos = {n: i for i, n in reversed(list(enumerate(names)))}
        c_at = pos.get("Confirmed")
        d_at = pos.get("Deaths")
        conf = deaths = rows = 0
        for line in g[(g["line_no"] > 1) & (g["line"] != "")]["line"]:
            cells = next(csv.reader([line]))
            rows += 1
            c = count_of(cells[c_at]) if c_at is not None and c_at < len(cells) else None
            d = count_of(cells[d_at]) if d_at is not None and d_at < len(cells) else None
            conf += c or 0
            deaths += d or 0
        out[key] = (conf, deaths, rows)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, spark):
    folder = data_dir(request.param)
    log = spark.read.parquet(f"{folder}/file_log.parquet").toPandas()
    lines = spark.read.parquet(f"{folder}/report_lines.parquet").toPandas()
    return folder, log.drop(columns=["event_id"]).drop_duplicates(), lines


def test_file_revision_changes(spark, feed):
    folder, log, lines = feed
    totals = version_totals(lines)
    versions = log[log["action"].isin(["added", "revised"]) & log["file_name"].str.endswith(".csv")]
    expected = {}
    for _, ev in versions[versions["action"] == "revised"].iterrows():
        same = versions[(versions["source"] == ev.source) & (versions["file_name"] == ev.file_name)
                        & (versions["fetched_at"] < ev.fetched_at)]
        prev = same["fetched_at"].max() if len(same) else None
        after = totals.get((ev.source, ev.file_name, ev.fetched_at), (0, 0, 0))
        before = totals.get((ev.source, ev.file_name, prev), (0, 0, 0)) if prev is not None else (None, None, None)
        expected[(ev.source, ev.file_name, ev.fetched_at)] = (prev, before[0], after[0], before[1], after[1], before[2], after[2])
    got = jobs.file_revision_changes(spark, folder).toPandas()
    assert len(got) == len(expected)
    for r in got.itertuples():
        prev, cb, ca, db, da, rb, ra = expected[(r.source, r.file_name, r.fetched_at)]
        assert (pd.isna(r.prev_fetched_at) and prev is None) or r.prev_fetched_at == prev
        assert (r.confirmed_after, r.deaths_after, r.rows_after) == (ca, da, ra)
        if prev is None:
            assert pd.isna(r.confirmed_before) and pd.isna(r.rows_before)
        else:
            assert (r.confirmed_before, r.deaths_before, r.rows_before) == (cb, db, rb)


def test_withdrawn_report_files(spark, feed):
    folder, log, lines = feed
    totals = version_totals(lines)
    prio = {"removed": 2, "revised": 1, "added": 0}
    expected = {}
    for (source, name), g in log.groupby(["source", "file_name"]):
        g = g.assign(p=g["action"].map(prio)).sort_values(["fetched_at", "p"])
        last = g.iloc[-1]
        if last.action != "removed":
            continue
        earlier = g[g["action"].isin(["added", "revised"]) & (g["fetched_at"] < last.fetched_at)]
        at = earlier["fetched_at"].max() if len(earlier) else None
        is_report = name.endswith(".csv")
        t = totals.get((source, name, at), (0, 0, 0)) if (at is not None and is_report) else (0, 0, 0)
        expected[(source, name)] = (is_report, last.fetched_at, at, t[2], t[0], t[1])
    got = jobs.withdrawn_report_files(spark, folder).toPandas()
    assert len(got) == len(expected)
    for r in got.itertuples():
        is_report, removed_at, at, rows, conf, deaths = expected[(r.source, r.file_name)]
        assert r.is_report == is_report and r.Removed_at == removed_at
        assert (pd.isna(r.Last_version_at) and at is None) or r.Last_version_at == at
        assert (r.Data_rows, r.Confirmed_sum, r.Deaths_sum) == (rows, conf, deaths)
