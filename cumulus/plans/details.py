"""Figures below the published tables: counties, active cases, and where every report line went."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.functions.ratios import sum0
from cumulus.functions.text import parse_count
from cumulus.operators.cleaning import exclude_ships, is_excluded, recode_labels
from cumulus.operators.joins import LOOKUP_MAX_ROWS, small_side
from cumulus.operators.series import grouped_sum0, with_deltas
from cumulus.plans.dashboard import clean_reports, ingest_parsed
from cumulus.rules import DEFAULT_RULES, CleaningRules, Conventions

# Header names of the fields that only these tables use.
COUNTY_FIELDS = ("FIPS", "Admin2")
RECOVERED_FIELD = ("Recovered",)


def county_daily(parsed: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Per county and report date: summed counts, and deltas since the county's previous report.

    `parsed` has the COUNTY_FIELDS.  Counties needn't be in the place lookup.  A missing province is a value of its own.
    """
    rows = parsed.filter(F.col("admin2").isNotNull()).select(
        F.col("report_date").alias("Date"), F.col("country_region").alias("Country_Region"),
        F.col("province_state").alias("Province_State"), F.col("admin2").alias("Admin2"), F.col("fips").alias("FIPS"),
        F.col("confirmed").alias("Confirmed"), F.col("deaths").alias("Deaths"),
    )
    county = ["Country_Region", "Province_State", "Admin2"]
    cleaned = recode_labels(exclude_ships(rows, rules), rules).withColumn("Province_State", F.nullif("Province_State", F.lit("")))
    summed = cleaned.groupBy("Date", *county).agg(
        F.min("FIPS").alias("FIPS"), sum0("Confirmed").alias("Confirmed"), sum0("Deaths").alias("Deaths")
    )
    return with_deltas(summed, county)


def country_active(parsed: DataFrame, geo: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Per country and report date: active cases, worked out from the other counts where a report has none.

    `parsed` has the RECOVERED_FIELD.  Active is NULL where no line of the country allows a figure.
    """
    none = F.lit(0)
    others = F.col("confirmed") - F.coalesce("deaths", none) - F.coalesce(parse_count(F.col("recovered")), none)
    unknown_stays = Conventions(all_null_sum_is_zero=False)
    raw = ingest_parsed(parsed.withColumn("active", F.coalesce("active", others)), unknown_stays)
    cleaned = clean_reports(raw, geo, rules, unknown_stays).filter(F.col("Country_Region").isNotNull())
    summed = grouped_sum0(cleaned, ["Country_Region", "Date"], ("Confirmed", "Active"), zero_when_empty=False)
    return with_deltas(
        summed.withColumn("Confirmed", F.coalesce("Confirmed", none)), ["Country_Region"], pairs=[("Active", "Active_change")]
    )


def trace_lines(parsed: DataFrame, geo: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Every report line with its Fate: 'published', 'excluded', or 'unlocated' where its place has no position.

    Times_counted says how often a published line enters its country's figures, once for each lookup row of its place.
    """
    lines = parsed.select(
        "source", "file_name", "line_no", F.col("report_date").alias("Date"), F.col("country_region").alias("Country_Region"),
        F.col("province_state").alias("Province_State"), "confirmed", "deaths",
    )
    left_out = is_excluded(F.col("Province_State"), F.col("Country_Region"), rules)
    keyed = recode_labels(lines.withColumn("left_out", left_out), rules)
    places = geo.filter("Lat IS NOT NULL AND Combined_Key IS NOT NULL").groupBy("Combined_Key").agg(F.count(F.lit(1)).alias("n"))
    fate = F.when(F.col("left_out"), "excluded").when(F.col("n").isNotNull(), "published").otherwise("unlocated")
    kept = lambda value: F.when(~F.col("left_out"), value)
    return keyed.join(small_side(places, LOOKUP_MAX_ROWS, bounded_by=geo), "Combined_Key", "left").select(
        "source", "file_name", "line_no", "Date", kept(F.col("Country_Region")).alias("Country_Region"),
        kept(F.col("Combined_Key")).alias("Combined_Key"), fate.alias("Fate"),
        F.coalesce(kept(F.col("n")), F.lit(0)).cast("bigint").alias("Times_counted"), "confirmed", "deaths",
    )
