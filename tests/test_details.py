"""Counties, active cases and the fate of report lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cumulus import jobs
from cumulus.plans import details
from conftest import data_dir

PARSED = (
    "source string, file_name string, line_no int, report_date date, province_state string, country_region string, "
    "confirmed bigint, deaths bigint, active bigint, recovered string, fips string, admin2 string"
)
GEO = "iso3 string, Combined_Key string, Population bigint, Lat double, Long double, Continent string"
DAYS = [dt.date(2020, 3, d) for d in (1, 2, 3)]


def lines(spark, *rows):
    """Parsed report lines, made up for the tests, from (day, province, country, confirmed, deaths, active, recovered, fips, county)."""
    return spark.createDataFrame([("s", "f", n, DAYS[r[0]], *r[1:]) for n, r in enumerate(rows, 2)], PARSED)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_traced_lines_add_up_to_the_country_series(spark, folder):
    path = data_dir(folder)
    published = jobs.trace_report_lines(spark, path).filter("Fate = 'published'")
    figure = lambda c: F.sum(F.coalesce(F.col(c), F.lit(0)) * F.col("Times_counted"))
    got = published.groupBy("Country_Region", "Date").agg(figure("confirmed"), figure("deaths")).collect()
    want = jobs.country_daily_series(spark, path).select("Country_Region", "Date", "Confirmed", "Deaths").collect()
    assert want and {tuple(r) for r in got} == {tuple(r) for r in want}


def test_active_cases_are_worked_out_where_a_report_has_none(spark):
    geo = spark.createDataFrame([("AAA", "A", 10, 1.0, 1.0, "X"), ("BBB", "B", 10, 1.0, 1.0, "X")], GEO)
    parsed = lines(
        spark, (0, None, "A", 10, 1, None, "4", None, None), (1, None, "A", 20, None, None, "n/a", None, None),
        (2, None, "A", 30, 1, 7, "9", None, None), (0, None, "B", None, 1, None, "2", None, None),
        (1, None, "B", 3, 1, 0, None, None, None), (1, None, "elsewhere", 3, 1, 0, None, None, None),
    )
    got = details.country_active(parsed, geo).orderBy("Country_Region", "Date")
    assert [tuple(r) for r in got.select("Country_Region", "Confirmed", "Active", "Active_change").collect()] == [
        ("A", 10, 5, None), ("A", 20, 20, 15), ("A", 30, 7, -13), ("B", 0, None, None), ("B", 3, 0, None),
    ]


def test_counties_keep_their_own_series(spark):
    parsed = lines(
        spark, (0, "P", "US", 5, 1, None, None, "02", "Lake"), (0, "P", "US", 2, None, None, None, "01", "Lake"),
        (2, "P", "US", 6, 2, None, None, None, "Lake"), (1, "Q", "US", 9, 0, None, None, "03", "Lake"),
        (1, "UK", "UK", 1, 0, None, None, None, "Lake"), (1, "P", "US", 100, 0, None, None, None, None),
        (1, "Diamond Princess", "US", 4, 0, None, None, None, "Lake"),
    )
    got = details.county_daily(parsed).orderBy("Country_Region", "Province_State", "Date")
    assert [tuple(r) for r in got.select("Province_State", "FIPS", "Confirmed", "Deaths", "New_cases", "New_deaths").collect()] == [
        ("P", "01", 7, 1, None, None), ("P", None, 6, 2, -1, 1), ("Q", "03", 9, 0, None, None), (None, None, 1, 0, None, None),
    ]
