"""Point-in-time views against a brute-force replay: the reference series recomputed at every event time."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from cumulus import jobs
from cumulus.plans import history
from cumulus.plans.reference_sql import COUNTRY_DAILY_SERIES
from compare import rows
from conftest import data_dir


def stamp(t: dt.datetime) -> str:
    return f"TIMESTAMPTZ '{t.astimezone(dt.timezone.utc).isoformat()}'"


def replay(folder: str):
    """The country series after every event, and (country, date) -> (first moment it exists, counts then), from DuckDB."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("place_lookup", "continent_lookup"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.execute(f"CREATE TABLE all_log AS SELECT * FROM read_parquet('{folder}/file_log.parquet')")
    con.execute(f"CREATE TABLE all_lines AS SELECT * FROM read_parquet('{folder}/report_lines.parquet')")
    moments = [r[0] for r in con.execute("SELECT DISTINCT fetched_at FROM all_log ORDER BY 1").fetchall()]
    first, states = {}, {}
    for t in moments:
        con.execute(f"CREATE OR REPLACE VIEW file_log AS SELECT * FROM all_log WHERE fetched_at <= {stamp(t)}")
        con.execute(f"CREATE OR REPLACE VIEW report_lines AS SELECT * FROM all_lines WHERE fetched_at <= {stamp(t)}")
        states[t] = set(con.execute(
            "SELECT Country_Region, Date, Confirmed, Deaths, Active FROM (" + COUNTRY_DAILY_SERIES + ")"
        ).fetchall())
        for country, date, confirmed, deaths, _ in states[t]:
            first.setdefault((country, date), (t, confirmed, deaths))
    return states, first


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def replayed(small):
    return replay(small)


def test_first_vs_final_matches_replay(spark, small, replayed):
    _, first = replayed
    got = jobs.first_vs_final_country_counts(spark, small).collect()
    assert got
    for r in got:
        t, c, d = first[(r.Country_Region, r.Date)]
        assert r.First_seen.replace(tzinfo=None) == t.astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert (r.First_confirmed, r.First_deaths) == (c, d)
        assert r.Confirmed_change == r.Final_confirmed - r.First_confirmed


def test_history_gives_every_past_state(spark, small, replayed):
    states, _ = replayed
    utc = lambda t: None if t is None else t.replace(tzinfo=dt.timezone.utc)
    spans = [(utc(r.Valid_from), utc(r.Valid_to), (r.Country_Region, r.Date, r.Confirmed, r.Deaths, r.Active))
             for r in jobs.country_daily_history(spark, small).collect()]
    for t, state in states.items():
        held = [row for start, end, row in spans if start <= t and (end is None or end > t)]
        assert len(held) == len(state) and set(held) == state
    by_key = {}
    for start, end, row in spans:
        by_key.setdefault(row[:2], []).append((start, end, row))
    for key_spans in by_key.values():
        key_spans.sort()
        for (_, end, row), (start, _, following) in zip(key_spans, key_spans[1:]):
            assert end is not None and (end < start or (end == start and row != following))


def test_history_of_files_that_vanish_and_return(spark):
    t = lambda day: dt.datetime(2020, 5, day)
    versions = "source string, file_name string, valid_from timestamp, valid_to timestamp"
    contributions = spark.createDataFrame([
        ("a", "1", t(1), t(3), "Chad", dt.date(2020, 4, 1), 5, 1, 0),
        ("a", "1", t(3), t(4), "Chad", dt.date(2020, 4, 1), 5, 1, 0),  # a revision that changes nothing
        ("b", "1", t(6), t(7), "Chad", dt.date(2020, 4, 1), 5, 1, 0),  # gone for two days, and back
        ("c", "1", t(7), None, "Chad", dt.date(2020, 4, 1), 0, 0, 0),
    ], versions + ", Country_Region string, Date date, Confirmed bigint, Deaths bigint, Active bigint")
    found = sorted((r.Valid_from.day, r.Valid_to and r.Valid_to.day, r.Confirmed)
                   for r in history.country_daily_history(contributions).collect())
    assert found == [(1, 4, 5), (6, 7, 5), (7, None, 0)]


def test_as_of_matches_replayed_series(spark, small, replayed):
    moments = list(replayed[0])
    t = moments[len(moments) // 3]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("place_lookup", "continent_lookup"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{small}/{name}.parquet')")
    con.execute(f"CREATE VIEW file_log AS SELECT * FROM read_parquet('{small}/file_log.parquet') WHERE fetched_at <= {stamp(t)}")
    con.execute(f"CREATE VIEW report_lines AS SELECT * FROM read_parquet('{small}/report_lines.parquet') "
                f"WHERE fetched_at <= {stamp(t)}")
    want = rows(con.sql(COUNTRY_DAILY_SERIES).fetchall())
    as_of = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    got = rows(jobs.as_of_country_daily(spark, small, as_of=as_of).collect())
    assert got == want


def test_as_of_after_last_event_is_the_series(spark, small):
    last = spark.read.parquet(f"{small}/file_log.parquet").select(F.max("fetched_at")).first()[0]
    got = jobs.as_of_country_daily(spark, small, as_of=last)
    full = jobs.country_daily_series(spark, small)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
