"""Column helpers and cleaning rules on small rows built here, odd cases included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cumulus.functions.dates import report_date, week_start
from cumulus.functions.ratios import per_scaled, percent_of, sum0
from cumulus.functions.text import csv_fields, is_bad_count, null_if_token, parse_count, strip_bom
from cumulus.operators.cleaning import combined_key, exclude_ships, recode
from cumulus.rules import COUNTRY_RECODES, PROVINCE_RECODES


# All labels, lines and counts below are made up for the tests.


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {kind}")


def test_csv_fields_quotes_and_empties(spark):
    lines = ['a,"Korea, South",,"x""y"', ",", "", '"1,204",12.0', "only"]
    got = [r[0] for r in one_column(spark, lines).select(csv_fields(F.col("c"))).collect()]
    assert got == [["a", "Korea, South", "", 'x"y'], ["", ""], [""], ["1,204", "12.0"], ["only"]]


def test_byte_order_mark_is_stripped_once(spark):
    got = [r[0] for r in one_column(spark, ["﻿FIPS,Admin2", "FIPS"]).select(strip_bom(F.col("c"))).collect()]
    assert got == ["FIPS,Admin2", "FIPS"]


@pytest.mark.parametrize("text,value", [
    ("12", 12), ("12.0", 12), ("12.", 12), ("-3", -3), ("+4", 4), ("007", 7),
    ("12a", None), ("1,204", None), ("--", None), ("#REF!", None), ("n.a.", None), (" 5", None),
    ("12.5", None), ("99999999999999999999", None),
])
def test_parse_count(spark, text, value):
    assert one_column(spark, [text]).select(parse_count(F.col("c"))).first()[0] == value


@pytest.mark.parametrize("text", ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>", "#N/A", "#NA"])
def test_null_tokens(spark, text):
    assert one_column(spark, [text]).select(null_if_token(F.col("c"))).first()[0] is None


def test_token_lookalikes_are_kept(spark):
    got = [r[0] for r in one_column(spark, ["na", "Na", "NONE", " NA", "NA "]).select(null_if_token(F.col("c"))).collect()]
    assert got == ["na", "Na", "NONE", " NA", "NA "]


def test_bad_counts(spark):
    values = [None, "", "NA", "12", "12.0", "12a", "--", "99999999999999999999"]
    got = [r[0] for r in one_column(spark, values).select(is_bad_count(F.col("c"))).collect()]
    assert got == [False, False, False, False, False, True, True, True]


def test_report_dates(spark):
    names = ["01-22-2020.csv", "02-30-2020.csv", "13-01-2020.csv", "1-22-2020.csv", "01-22-2020.CSV", "README.md"]
    got = [r[0] for r in one_column(spark, names).select(report_date(F.col("c"))).collect()]
    assert got == [dt.date(2020, 1, 22), None, None, None, None, None]


def test_week_start_is_monday(spark):
    days = [dt.date(2020, 3, d) for d in range(1, 9)]
    got = [r[0] for r in one_column(spark, days, "date").select(week_start(F.col("c"))).collect()]
    assert got == [dt.date(2020, 2, 24)] + [dt.date(2020, 3, 2)] * 7


def test_ratios_null_on_zero_divisor(spark):
    df = spark.createDataFrame([(5, 0), (5, None), (0, 0), (1, 3)], "n bigint, d bigint")
    got = df.select(per_scaled(F.col("n"), F.col("d"), 100).alias("a"), percent_of(F.col("n"), F.col("d")).alias("b")).collect()
    assert [tuple(r) for r in got[:3]] == [(None, None)] * 3
    assert got[3].a == pytest.approx(1 / (3 / 100)) and got[3].b == pytest.approx(1 / 3 * 100)


def test_sum0_of_all_null_is_zero(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 2)], "k string, v bigint")
    assert dict(df.groupBy("k").agg(sum0("v")).collect()) == {"a": 0, "b": 2}


def test_exclusion_keeps_null_labels(spark):
    rows = [(None, "Estavia"), ("Diamond Princess", "Estavia"), (None, "MS Zaandam"), ("Cruise Ship", None),
            (None, None), ("x", "Summer Olympics 2020 team"), ("cruise ship", "Estavia")]
    df = spark.createDataFrame(rows, "Province_State string, Country_Region string")
    kept = [tuple(r) for r in exclude_ships(df).collect()]
    assert kept == [(None, "Estavia"), (None, None), ("cruise ship", "Estavia")]


def test_recodes_whole_value_and_to_null(spark):
    provinces = ["Unknown", "Toronto, ON", "France", "Unknown ", "Ontario", None]
    got = [r[0] for r in one_column(spark, provinces).select(recode(F.col("c"), PROVINCE_RECODES)).collect()]
    assert got == [None, "Ontario", "", "Unknown ", "Ontario", None]
    countries = ["Mainland China", "UK", "South Korea", "Korea, South"]
    got = [r[0] for r in one_column(spark, countries).select(recode(F.col("c"), COUNTRY_RECODES)).collect()]
    assert got == ["China", "United Kingdom", "Korea, South", "Korea, South"]


def test_recode_twice_equals_once(spark):
    values = list(PROVINCE_RECODES) + ["Ontario", None]
    df = one_column(spark, values)
    once = [r[0] for r in df.select(recode(F.col("c"), PROVINCE_RECODES)).collect()]
    twice = [r[0] for r in df.select(recode(recode(F.col("c"), PROVINCE_RECODES), PROVINCE_RECODES)).collect()]
    assert once == twice


def test_combined_key(spark):
    df = spark.createDataFrame([("P", "C"), ("", "C"), (None, "C"), ("P", None)], "p string, c string")
    got = [r[0] for r in df.select(combined_key(F.col("p"), F.col("c"))).collect()]
    assert got == ["P, C", "C", "C", None]
