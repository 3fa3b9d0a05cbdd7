"""The opt-in conventions: NULL sums, null-safe continent codes and floating-point rates at a zero divisor."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cumulus.functions.ratios import divide, per_scaled
from cumulus.plans import dashboard as dash
from cumulus.rules import Conventions

# All places, codes and counts below are made up for the tests.

PLACES = "iso3 string, combined_key string, population bigint, lat double, long_ double"
CONTINENTS = "iso3 string, continent string"


def places(spark):
    return spark.createDataFrame([
        ("AAA", "Aland", 1000, 1.0, 2.0),
        (None, "Nowhere", 0, 3.0, 4.0),
    ], PLACES)


def continents(spark):
    return spark.createDataFrame([("AAA", "Europe"), (None, "Atlantis"), ("BBB", "Asia")], CONTINENTS)


def continent_by_key(geo):
    return {r["Combined_Key"]: r["Continent"] for r in geo.collect()}


def test_null_codes_match_nothing_by_default(spark):
    geo = dash.geo_lookup(places(spark), continents(spark))
    assert continent_by_key(geo) == {"Aland": "Europe", "Nowhere": None}


def test_null_codes_match_each_other_on_request(spark):
    geo = dash.geo_lookup(places(spark), continents(spark), conventions=Conventions(null_codes_match=True))
    assert continent_by_key(geo) == {"Aland": "Europe", "Nowhere": "Atlantis"}


def parsed_rows(spark):
    day = dt.date(2021, 3, 1)
    return spark.createDataFrame([
        (day, "Aland", None, 5, 1, None),
        (day, "Aland", None, 2, None, None),
        (day, "Nowhere", "East", None, None, None),
    ], "report_date date, country_region string, province_state string, confirmed bigint, deaths bigint, active bigint")


def test_all_null_sums_are_zero_by_default(spark):
    raw = {r["Country_Region"]: r for r in dash.ingest_parsed(parsed_rows(spark)).collect()}
    assert (raw["Aland"]["Confirmed"], raw["Aland"]["Deaths"], raw["Aland"]["Active"]) == (7, 1, 0)
    assert (raw["Nowhere"]["Confirmed"], raw["Nowhere"]["Active"]) == (0, 0)


def test_all_null_sums_stay_null_on_request(spark):
    keep = Conventions(all_null_sum_is_zero=False)
    raw = {r["Country_Region"]: r for r in dash.ingest_parsed(parsed_rows(spark), keep).collect()}
    assert (raw["Aland"]["Confirmed"], raw["Aland"]["Deaths"], raw["Aland"]["Active"]) == (7, 1, None)
    assert (raw["Nowhere"]["Confirmed"], raw["Nowhere"]["Deaths"]) == (None, None)


PAIRS = [(3, 0), (-3, 0), (0, 0), (None, 0), (3, None), (6, 3), (0, 5)]


def quotients(spark, zero_divisor):
    df = spark.createDataFrame(PAIRS, "n bigint, d bigint")
    return [r[0] for r in df.select(divide(F.col("n"), F.col("d"), zero_divisor)).collect()]


def test_zero_divisor_gives_null_by_default(spark):
    assert quotients(spark, "null") == [None, None, None, None, None, 2.0, 0.0]


def test_zero_divisor_gives_infinities_on_request(spark):
    got = quotients(spark, "inf")
    assert got[:2] == [math.inf, -math.inf]
    assert math.isnan(got[2])
    assert got[3:] == [None, None, 2.0, 0.0]


def test_scaled_rate_at_zero_population(spark):
    df = spark.createDataFrame([(10, 0), (10, 1000)], "n bigint, d bigint")
    got = [r[0] for r in df.select(per_scaled(F.col("n"), F.col("d"), 100_000, "inf")).collect()]
    assert got == [math.inf, 1000.0]


def test_unknown_zero_divisor_is_refused():
    with pytest.raises(ValueError):
        Conventions(zero_divisor="zero")


def test_whole_pipeline_under_the_literal_conventions(spark, odd):
    from cumulus import jobs
    literal = Conventions(all_null_sum_is_zero=False, null_codes_match=True, zero_divisor="inf")
    default, other = jobs.Dashboard.load(spark, odd), jobs.Dashboard.load(spark, odd, literal)
    for name in ("daily", "latest", "totals"):
        assert getattr(other, name)().count() == getattr(default, name)().count(), name


def test_null_sums_differ_only_where_every_value_is_null(spark, odd):
    from cumulus import jobs
    default = jobs.Dashboard.load(spark, odd)
    other = jobs.Dashboard.load(spark, odd, Conventions(all_null_sum_is_zero=False))
    a = default.daily().select("Country_Region", "Date", F.col("Active").alias("a"))
    b = other.daily().select("Country_Region", "Date", F.col("Active").alias("b"))
    pairs = a.join(b, ["Country_Region", "Date"]).filter(~F.col("a").eqNullSafe(F.col("b"))).collect()
    assert all(r["b"] is None and r["a"] == 0 for r in pairs)
