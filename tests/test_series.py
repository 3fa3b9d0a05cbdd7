"""Series kernels and queries without reference SQL, checked against brute force or their stated bounds."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cumulus import jobs
from cumulus.functions.sequences import doubling_base, isotonic_fit
from cumulus.plans import analytics
from conftest import data_dir


def brute_isotonic(y):
    """Non-decreasing least squares by merging blocks until no violation (slow but plain)."""
    blocks = [[v] for v in y]
    changed = True
    while changed:
        changed = False
        for i in range(len(blocks) - 1):
            if np.mean(blocks[i]) > np.mean(blocks[i + 1]):
                blocks[i:i + 2] = [blocks[i] + blocks[i + 1]]
                changed = True
                break
    return np.concatenate([[np.mean(b)] * len(b) for b in blocks]) if blocks else np.array([])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=0, max_size=30))
def test_isotonic_matches_brute_force(values):
    fit = isotonic_fit(np.array(values, dtype=float))
    assert np.allclose(fit, brute_isotonic([float(v) for v in values]))
    assert np.all(np.diff(fit) >= -1e-9)


def test_isotonic_keeps_monotone_series():
    y = np.array([1.0, 2.0, 2.0, 5.0])
    assert np.array_equal(isotonic_fit(y), y)


def brute_doubling(dates, values):
    out = []
    for i, (d, c) in enumerate(zip(dates, values)):
        base = None
        for j in range(i):
            if values[j] <= c / 2:
                base = dates[j]
        out.append(base)
    return out


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 200), min_size=1, max_size=40))
def test_doubling_base_matches_brute_force(values):
    dates = [dt.date(2020, 1, 1) + dt.timedelta(days=2 * i) for i in range(len(values))]
    order = list(range(len(values)))
    random.Random(len(values)).shuffle(order)
    pdf = pd.DataFrame({"Country_Region": "X", "Date": [dates[i] for i in order], "Confirmed": [values[i] for i in order]})
    got = doubling_base(pdf)
    assert list(got["Base_date"]) == brute_doubling(dates, values)


def test_monotone_repair_query(spark):
    folder = data_dir("sf0.01")
    fit = jobs.monotone_cumulative_repair(spark, folder).toPandas()
    daily = jobs.country_daily_series(spark, folder).toPandas()
    assert len(fit) == len(daily)
    for country, g in fit.sort_values("Date").groupby("Country_Region"):
        expected = brute_isotonic(g["Confirmed"].astype(float).tolist())
        assert np.allclose(g["Confirmed_fit"].to_numpy(), expected)
        assert (g["New_cases_fit"].dropna() >= -1e-9).all()
        assert pd.isna(g["New_cases_fit"].iloc[0])


def test_approx_estimates_within_bounds(spark):
    folder = data_dir("sf0.01")
    daily = jobs.country_daily_series(spark, folder)
    cleaned = jobs.clean_daily_reports(spark, folder)
    exact_c = dict(cleaned.groupBy("Date").agg(F.countDistinct("Country_Region")).collect())
    for date, est in jobs.approx_countries_per_day(spark, folder).collect():
        assert abs(est - exact_c[date]) <= 0.05 * exact_c[date]
    exact_p = dict(cleaned.groupBy("Date").agg(F.countDistinct("Combined_Key")).collect())
    for date, est in jobs.approx_places_per_day(spark, folder).collect():
        assert abs(est - exact_p[date]) <= 0.05 * exact_p[date]
    values = {}
    for cont, v in daily.filter(F.col("New_cases").isNotNull()).select("Continent", "New_cases").collect():
        values.setdefault(cont, []).append(v)
    for row in jobs.approx_new_cases_quantiles(spark, folder).collect():
        vals = sorted(values[row.Continent])
        n = len(vals)
        assert row.Rows == n
        for q, est in ((0.25, row.P25), (0.5, row.P50), (0.75, row.P75), (0.9, row.P90)):
            exact_rank = next(i for i in range(n) if (i + 1) >= q * n)
            ranks = [i for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1


def test_approx_raw_labels_per_source(spark):
    folder = data_dir("odd")
    parsed = jobs.parse_report_rows(spark, folder)
    exact = {r.source: r for r in parsed.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("country_region").alias("c"),
        F.countDistinct(F.struct("country_region", "province_state")).alias("p")).collect()}
    for r in jobs.approx_raw_labels_per_source(spark, folder).collect():
        e = exact[r.source]
        assert r.Rows == e.n
        assert abs(r.Est_countries - e.c) <= 0.05 * e.c and abs(r.Est_places - e.p) <= 0.05 * e.p


def test_epidemic_waves_cover_their_days(spark):
    folder = data_dir("sf0.01")
    waves = jobs.epidemic_wave_periods(spark, folder).toPandas()
    assert len(waves)
    assert (waves["Start_date"] <= waves["Peak_date"]).all() and (waves["Peak_date"] <= waves["End_date"]).all()
    for _, g in waves.groupby("Country_Region"):
        g = g.sort_values("Wave")
        assert list(g["Wave"]) == list(range(int(g["Wave"].min()), int(g["Wave"].min()) + len(g)))
        assert (g["Start_date"].iloc[1:].to_numpy() > g["End_date"].iloc[:-1].to_numpy()).all()


def test_country_change_generalizes_lookbacks(spark):
    folder = data_dir("sf0.01")
    latest = {r.Country_Region: r for r in jobs.country_latest_summary(spark, folder).collect()}
    daily = jobs.Dashboard.load(spark, folder).daily()
    for n, col in ((7, "New_cases_last_week"), (28, "New_cases_last_month")):
        for r in analytics.country_change_over_reports(daily, n).collect():
            assert r.Change_cases == getattr(latest[r.Country_Region], col)
    with pytest.raises(ValueError):
        analytics.country_change_over_reports(daily, 0)


def test_deltas_sum_to_latest(spark):
    folder = data_dir("sf0.01")
    pdf = jobs.country_daily_series(spark, folder).toPandas().sort_values("Date")
    for _, g in pdf.groupby("Country_Region"):
        assert g["Confirmed"].iloc[0] + g["New_cases"].iloc[1:].sum() == g["Confirmed"].iloc[-1]


def test_no_countries_sums_to_daily_rows(spark):
    folder = data_dir("sf0.01")
    totals = jobs.world_daily_totals(spark, folder)
    assert totals.agg(F.sum("No_countries")).first()[0] == jobs.country_daily_series(spark, folder).count()


def brute_waves(days, values, smooth_days=7, threshold=0.1):
    """Waves of one country's calendar series, by plain loops."""
    smoothed = []
    for i in range(len(values)):
        window = [v for v in values[max(0, i - smooth_days + 1):i + 1] if v is not None]
        smoothed.append(sum(window) / len(window) if window else None)
    known = [s for s in smoothed if s is not None]
    peak = max(known) if known else None
    inside = [s is not None and s > 0 and s >= threshold * peak for s in smoothed]
    waves, i = [], 0
    while i < len(values):
        if not inside[i]:
            i += 1
            continue
        j = i
        while j + 1 < len(values) and inside[j + 1]:
            j += 1
        top = max(smoothed[i:j + 1])
        peak_day = next(days[k] for k in range(i, j + 1) if smoothed[k] == top)
        cases = sum(v for v in values[i:j + 1] if v is not None)
        waves.append((len(waves) + 1, days[i], peak_day, days[j], top, cases))
        i = j + 1
    return waves


def test_epidemic_waves_match_brute_force(spark):
    # Made-up calendar series: two outbreaks, a quiet stretch with nulls and zeros, a negative correction.
    rng = random.Random(7)
    start = dt.date(2021, 1, 1)
    series = {
        "Aland": [0] * 5 + [rng.randint(50, 400) for _ in range(30)] + [0, None, 0, None] * 5
                 + [rng.randint(100, 900) for _ in range(25)] + [-40] + [rng.randint(0, 3) for _ in range(20)],
        "Borduria": [None, None] + [rng.randint(0, 20) for _ in range(60)],
        "Carpania": [None] * 10,
    }
    rows = [(c, start + dt.timedelta(days=i), v) for c, vals in series.items() for i, v in enumerate(vals)]
    calendar = spark.createDataFrame(rows, "Country_Region string, Date date, New_cases bigint")
    got = sorted(tuple(r) for r in analytics.epidemic_wave_periods(calendar).collect())
    want = sorted(
        (c, *w) for c, vals in series.items()
        for w in brute_waves([start + dt.timedelta(days=i) for i in range(len(vals))], vals)
    )
    assert len(got) == len(want) and len(want) >= 3
    for g, w in zip(got, want):
        assert g[:5] == w[:5] and g[6] == w[6]
        assert g[5] == pytest.approx(w[5])
