"""Reading a feed from folders of CSV files that were made up for the test."""

from __future__ import annotations

import os
import tempfile

import pytest

from cumulus import jobs
from cumulus.rules import CleaningRules
from cumulus.sources.report_lines import parse_report_rows
from cumulus.sources.tables import Feed

PLACES = "uid,iso3,combined_key,population,lat,long_\n1,AAA,Aland,1000,1.5,2.5\n2,BBB,\"North, Bland\",50,3,4\n3,BBB,Bland,70,3,4\n"
CONTINENTS = "country,iso3,continent\nAland,AAA,Europe\nBland,BBB,Asia\n"
OLD = "﻿Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered\n,Aland,x,5,1,0\nNorth,Bland,x,7,,0\n"
NEW = ("FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key\r\n"
       ",,,Aland,x,,,9,2,0,7,Aland\r\n,,North,Bland,x,,,8,1,0,7,\"Bland, North\"\r\n")


@pytest.fixture
def folder():
    root = tempfile.mkdtemp(prefix="cumulus-reports-")
    os.makedirs(f"{root}/desk")
    for name, text in (("places.csv", PLACES), ("continents.csv", CONTINENTS), ("desk/03-01-2020.csv", OLD),
                       ("desk/03-02-2020.csv", NEW), ("desk/README.md", "not a report")):
        with open(f"{root}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return root


def build(spark, root, out="tables", **options):
    return jobs.dashboard_from_report_folders(
        spark, {"desk": f"{root}/desk"}, f"{root}/places.csv", f"{root}/continents.csv", f"{root}/{out}", **options)


def test_tables_from_both_layouts(spark, folder):
    rows = build(spark, folder, strict=True).orderBy("Country_Region", "Date").collect()
    assert [(r.Country_Region, str(r.Date), r.Confirmed, r.Deaths, r.New_cases, r.Population, r.Continent) for r in rows] == [
        ("Aland", "2020-03-01", 5, 1, None, 1000, "Europe"), ("Aland", "2020-03-02", 9, 2, 4, 1000, "Europe"),
        ("Bland", "2020-03-01", 7, 0, None, 70, "Asia"), ("Bland", "2020-03-02", 8, 1, 1, 70, "Asia"),
    ]
    assert spark.read.parquet(f"{folder}/tables/daily_total").count() == 2


def test_lookups_with_missing_value_tokens_and_floating_counts(spark, folder):
    with open(f"{folder}/places.csv", "w", encoding="utf-8") as f:
        f.write("uid,iso3,combined_key,population,lat,long_\n1.0,NA,Aland,1000.0,1.5,NA\n2,BBB,Bland,N/A,3.0,4\n3,BBB,Bland,7E1,3,4\n4,BBB,\"North, Bland\",,3,4\n")
    latest = {r.Country_Region: r for r in build(spark, folder).collect()}
    assert (latest["Aland"].iso3, latest["Aland"].Population, latest["Aland"].Long, latest["Aland"].Continent) == (None, 1000, None, None)
    # Of two rows for one country, the one with a population is taken.
    assert (latest["Bland"].Population, latest["Bland"].Continent) == (70, "Asia")


def test_own_cleaning_rules_reach_the_series(spark, sf001):
    feed = Feed.load(spark, sf001)
    usual = {r[0] for r in jobs.Dashboard(feed).latest().select("Country_Region").collect()}
    gone = sorted(usual)[0]
    rules = CleaningRules(excluded_country_substrings=(gone,))
    assert gone not in {r[0] for r in jobs.Dashboard(feed, rules=rules).latest().select("Country_Region").collect()}
