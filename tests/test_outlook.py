"""Reproduction numbers against plain Python, and forecasts against days that were held back."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from cumulus import jobs
from cumulus.plans import analytics, forecast

CALENDAR = "Country_Region string, Date date, Confirmed bigint, New_cases bigint"


def table(spark, series):
    rows = []
    for country, cases in series.items():
        total = 0
        for i, n in enumerate(cases):
            total += n or 0
            rows.append((country, dt.date(2021, 1, 1) + dt.timedelta(i), total, n))
    return spark.createDataFrame(rows, CALENDAR)


def test_reproduction_number_equals_its_definition(spark):
    rng = random.Random(6)
    series = {"A": [None] + [rng.randrange(-5, 80) for _ in range(60)], "B": [None, 0, 0, 9] + [0] * 40, "C": [None]}
    raw = [s * s * math.exp(-0.6 * s) for s in range(1, 15)]
    w = [x / sum(raw) for x in raw]
    found = {(r.Country_Region, r.Date): (r.Cases_7d, r.R) for r in analytics.reproduction_number_series(table(spark, series)).collect()}
    assert len(found) == sum(map(len, series.values()))
    for country, cases in series.items():
        new = lambda d: max(cases[d] or 0, 0) if 0 <= d < len(cases) else 0
        for day in range(len(cases)):
            week = range(day - 6, day + 1)
            expected = sum(w[s - 1] * new(d - s) for d in week for s in range(1, 15))
            got = found[country, dt.date(2021, 1, 1) + dt.timedelta(day)]
            assert got[0] == sum(map(new, week))
            assert got[1] == (pytest.approx(got[0] / expected) if expected else None)
    scaled = {k: [None if n is None else 1000 * n for n in v] for k, v in series.items()}
    for r in analytics.reproduction_number_series(table(spark, scaled)).collect():
        assert r.R == (None if found[r.Country_Region, r.Date][1] is None else pytest.approx(found[r.Country_Region, r.Date][1]))


def waves(rng, days=400):
    """Made-up daily cases that rise and fall in waves, with noise."""
    phase, length, size = rng.uniform(0, 6), rng.uniform(60, 140), rng.uniform(20, 2000)
    return [int(size * math.exp(1.5 * math.sin(phase + 2 * math.pi * d / length)) * rng.lognormvariate(0, 0.15)) for d in range(days)]


def test_forecast_beats_repeating_the_last_week(spark):
    rng = random.Random(9)
    series = {f"c{i:02}": waves(rng) for i in range(40)}
    inside = total = 0
    error, repeated = 0.0, 0.0
    for held_back in (14, 45, 80):
        known = {k: v[:-held_back] for k, v in series.items()}
        rows = forecast.forecast_country_cases(table(spark, known)).collect()
        assert len(rows) == 14 * len(series)
        for r in rows:
            past, later = known[r.Country_Region], series[r.Country_Region]
            true = sum(later[:len(past) + r.Days_ahead])
            inside += r.Low <= true <= r.High
            total += 1
            rise = true - sum(past)
            error += abs(math.log((r.Confirmed - sum(past) + 1) / (rise + 1)))
            repeated += abs(math.log((sum(past[-7:]) / 7 * r.Days_ahead + 1) / (rise + 1)))
    # The range is made to hold 80 % of the outcomes.
    assert 0.7 <= inside / total <= 0.9
    assert error < 0.8 * repeated


def test_forecast_of_short_and_odd_series(spark):
    series = {"one": [None], "short": [None, 3, 4], "flat": [5] * 60, "none": [None] + [0] * 50, "dips": [9, -5] * 30}
    rows = forecast.forecast_country_cases(table(spark, series)).collect()
    assert sorted({(r.Country_Region, r.Days_ahead) for r in rows}) == sorted((c, d) for c in series for d in range(1, 15))
    assert all(r.Low <= r.Confirmed <= r.High for r in rows)
    flat = [r.Confirmed for r in rows if r.Country_Region == "flat" and r.Days_ahead == 14]
    assert flat == [300 + 14 * 5]


def test_forecast_starts_after_the_latest_report(spark, sf001):
    last = dict(jobs.country_daily_series(spark, sf001).groupBy("Country_Region").agg(F.max("Date")).collect())
    for r in jobs.forecast_country_cases(spark, sf001).collect():
        assert r.Date == last[r.Country_Region] + dt.timedelta(r.Days_ahead)
