"""The dashboard pipeline: place dimension, raw and cleaned reports, and the three published tables.

    place_lookup ─┬─> geo_lookup ─────┬──────────────────┬──────────────┐
    continent  ───┘                   v                  v              v
    report_lines, file_log ─> ingest ─> clean_reports ─> country_daily ─┬─> country_latest
                                                                        └─> world_totals

Shuffles: one partial+final aggregate for the ingest (keyed by date and raw
labels), one for the country roll-up, one window per country (its rows are one
per report date, so bounded by the calendar), and one aggregate each for the
latest figures and the world totals.  Lookups join as broadcasts behind a
row-count check.

Every step takes `conventions` (see `cumulus.rules.Conventions`): how sums over
only NULL counts, NULL continent codes and zero divisors are treated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.functions.ratios import per_scaled, percent_of, sum0
from cumulus.operators.cleaning import exclude_ships, recode, recode_labels
from cumulus.operators.joins import LOOKUP_MAX_ROWS, small_side
from cumulus.operators.series import first_nulls_last, grouped_sum0, lookback, with_deltas
from cumulus.rules import DEFAULT_CONVENTIONS, DEFAULT_RULES, CleaningRules, Conventions
from cumulus.sources.report_lines import parse_report_rows

GEO_COLUMNS = ["iso3", "Combined_Key", "Population", "Lat", "Long", "Continent"]
RAW_COLUMNS = ["Country_Region", "Province_State", "Confirmed", "Deaths", "Active", "Date"]
CLEAN_COLUMNS = [
    "Date", "Province_State", "Country_Region", "Continent", "Lat", "Long", "Confirmed", "Deaths",
    "Active", "Combined_Key", "Population", "Incidence_Rate", "Case_Fatality_pc",
]
DAILY_COLUMNS = [
    "Date", "Country_Region", "Confirmed", "Deaths", "Active", "New_cases", "New_deaths",
    "iso3", "Population", "Lat", "Long", "Continent",
]
LATEST_COLUMNS = [
    "Country_Region", "Confirmed", "Deaths", "Active", "Deaths_per_100", "iso3", "Population", "Lat",
    "Long", "Continent", "Cases_per_million", "Confirmed_last_week", "Deaths_last_week",
    "New_cases_last_week", "New_deaths_last_week", "Confirmed_last_month", "Deaths_last_month",
    "New_cases_last_month", "New_deaths_last_month",
]
TOTAL_COLUMNS = ["Date", "Confirmed", "Deaths", "Active", "New_cases", "New_deaths", "Deaths_per_100", "No_countries"]
PROVINCE_DAILY_COLUMNS = ["Date", "Combined_Key", "Confirmed", "Deaths", "Active", "New_cases", "New_deaths"]

WEEK_REPORTS = 7
MONTH_REPORTS = 28


def geo_lookup(place_lookup: DataFrame, continent_lookup: DataFrame, rules: CleaningRules = DEFAULT_RULES,
               conventions: Conventions = DEFAULT_CONVENTIONS) -> DataFrame:
    """The place dimension: one row per lookup row (and per continent match), key repaired.

    The continent join is on SQL equality, so a NULL iso3 matches nothing (with
    `null_codes_match` it matches a NULL code of the continent list); a code
    listed twice gives two rows, as the lookup holds them.
    """
    places = place_lookup.select(
        "iso3",
        recode(F.col("combined_key"), rules.lookup_key_fixes).alias("Combined_Key"),
        F.col("population").cast("bigint").alias("Population"),
        F.col("lat").cast("double").alias("Lat"),
        F.col("long_").cast("double").alias("Long"),
    )
    continents = continent_lookup.select("iso3", F.col("continent").alias("Continent"))
    if not conventions.null_codes_match:
        continents = continents.filter(F.col("iso3").isNotNull())
        return places.join(small_side(continents, LOOKUP_MAX_ROWS), "iso3", "left").select(*GEO_COLUMNS)
    codes = small_side(continents.withColumnRenamed("iso3", "_code"), LOOKUP_MAX_ROWS)
    return places.join(codes, places["iso3"].eqNullSafe(codes["_code"]), "left").select(*GEO_COLUMNS)


def country_rows(geo: DataFrame) -> DataFrame:
    """One geography row per key, for joining on a country name.

    The dimension may repeat a key (a code listed twice in the continent list, or
    a place entered twice); repeated identical rows collapse, and where they
    differ the first by (Population, Lat, Long, Continent, iso3), nulls last, is
    taken so that the joined series keeps one row per country and date.
    """
    best = first_nulls_last(("Population", "Lat", "Long", "Continent", "iso3")).alias("g")
    return geo.filter(F.col("Combined_Key").isNotNull()).groupBy("Combined_Key").agg(best).select(
        "Combined_Key", "g.iso3", "g.Population", "g.Lat", "g.Long", "g.Continent"
    )


def ingest_reports(report_lines: DataFrame, file_log: DataFrame,
                   conventions: Conventions = DEFAULT_CONVENTIONS) -> DataFrame:
    """Raw reports: per report date and raw (country, province) labels, the counts summed over
    all current report files of that date.  NULL labels are groups of their own."""
    return ingest_parsed(parse_report_rows(report_lines, file_log), conventions)


def ingest_parsed(parsed: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS) -> DataFrame:
    """The raw report table from parsed report rows (see `ingest_reports`)."""
    renamed = parsed.select(
        F.col("report_date").alias("Date"),
        F.col("country_region").alias("Country_Region"),
        F.col("province_state").alias("Province_State"),
        F.col("confirmed").alias("Confirmed"),
        F.col("deaths").alias("Deaths"),
        F.col("active").alias("Active"),
    )
    keys = ["Date", "Country_Region", "Province_State"]
    return grouped_sum0(renamed, keys, zero_when_empty=conventions.all_null_sum_is_zero).select(*RAW_COLUMNS)


def locate(df: DataFrame, geo: DataFrame) -> DataFrame:
    """Attach the dimension on Combined_Key and keep rows with a located (non-null Lat) match."""
    located = geo.filter(F.col("Lat").isNotNull() & F.col("Combined_Key").isNotNull())
    return df.join(small_side(located, LOOKUP_MAX_ROWS, bounded_by=geo), "Combined_Key", "inner")


def clean_reports(raw: DataFrame, geo: DataFrame, rules: CleaningRules = DEFAULT_RULES,
                  conventions: Conventions = DEFAULT_CONVENTIONS) -> DataFrame:
    """Drop ships and events, recode labels, key and locate rows, add incidence and case fatality.

    Rows are not re-summed after recoding, so one date and key may appear more than once.
    """
    keyed = recode_labels(exclude_ships(raw, rules), rules)
    return (
        locate(keyed, geo)
        .withColumns({
            "Incidence_Rate": per_scaled(F.col("Confirmed"), F.col("Population"), 100_000, conventions.zero_divisor),
            "Case_Fatality_pc": percent_of(F.col("Deaths"), F.col("Confirmed"), conventions.zero_divisor),
        })
        .select(*CLEAN_COLUMNS)
    )


def country_daily(cleaned: DataFrame, geo: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS) -> DataFrame:
    """Per country and report date: summed counts, deltas since the previous report, and geography."""
    summed = grouped_sum0(cleaned.filter(F.col("Country_Region").isNotNull()), ["Date", "Country_Region"],
                          zero_when_empty=conventions.all_null_sum_is_zero)
    deltas = with_deltas(summed, ["Country_Region"])
    countries = small_side(country_rows(geo), LOOKUP_MAX_ROWS, bounded_by=geo)
    return (
        deltas.join(countries, deltas["Country_Region"] == countries["Combined_Key"], "left")
        .select(*DAILY_COLUMNS)
    )


def country_latest(daily: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS) -> DataFrame:
    """One row per country: latest non-null counts, rates, and change over the last 7 and 28 reports."""
    latest = lookback(
        daily,
        ["Country_Region"],
        {
            WEEK_REPORTS: {"Confirmed": "Confirmed_last_week", "Deaths": "Deaths_last_week"},
            MONTH_REPORTS: {"Confirmed": "Confirmed_last_month", "Deaths": "Deaths_last_month"},
        },
        constant=("iso3", "Population", "Lat", "Long", "Continent"),
    )
    return (
        latest.withColumns({
            "Deaths_per_100": per_scaled(F.col("Deaths"), F.col("Confirmed"), 100, conventions.zero_divisor),
            "Cases_per_million": per_scaled(F.col("Confirmed"), F.col("Population"), 1_000_000,
                                            conventions.zero_divisor),
            "New_cases_last_week": F.col("Confirmed") - F.col("Confirmed_last_week"),
            "New_deaths_last_week": F.col("Deaths") - F.col("Deaths_last_week"),
            "New_cases_last_month": F.col("Confirmed") - F.col("Confirmed_last_month"),
            "New_deaths_last_month": F.col("Deaths") - F.col("Deaths_last_month"),
        })
        .select(*LATEST_COLUMNS)
    )


def world_totals(daily: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS) -> DataFrame:
    """Worldwide totals per report date; New_cases is the sum of country deltas."""
    zero = conventions.all_null_sum_is_zero
    return (
        daily.groupBy("Date")
        .agg(*[sum0(c, zero).alias(c) for c in ("Confirmed", "Deaths", "Active", "New_cases", "New_deaths")],
             F.count(F.lit(1)).alias("No_countries"))
        .withColumn("Deaths_per_100", per_scaled(F.col("Deaths"), F.col("Confirmed"), 100, conventions.zero_divisor))
        .select(*TOTAL_COLUMNS)
    )


def province_daily(cleaned: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS) -> DataFrame:
    """Per place key and report date: summed counts and deltas since that place's previous report."""
    summed = grouped_sum0(cleaned, ["Date", "Combined_Key"], zero_when_empty=conventions.all_null_sum_is_zero)
    return with_deltas(summed, ["Combined_Key"]).select(*PROVINCE_DAILY_COLUMNS)
