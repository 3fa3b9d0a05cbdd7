"""Audits of the feed and of what the cleaning does to it.

File-level audits read the arrival log (one row per event, tiny next to the
lines); line-level audits join the lines of the versions they need to a
version table that is broadcast only when a bounded count shows it is small.
Series audits run over the per-country daily series, whose windows are bounded
by the number of report dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.dates import REPORT_NAME, report_date, utc_date, utc_midnight_micros
from cumulus.functions.ratios import sum0
from cumulus.operators.cleaning import excluded_rows, exclude_ships, recode, recode_labels
from cumulus.operators.text_match import nearest_texts, plain_form
from cumulus.operators.joins import FILE_TABLE_MAX_ROWS, LOOKUP_MAX_ROWS, small_side
from cumulus.rules import DEFAULT_RULES, CleaningRules
from cumulus.sources.report_files import (
    FILE_KEY, VERSION_KEY, current_events, current_report_versions, distinct_events, file_inventory,
)
from cumulus.sources.report_lines import bound_data_lines, header_layouts, parse_versions, quarantine_reason


def _current_lines(report_lines: DataFrame, file_log: DataFrame) -> DataFrame:
    versions = current_report_versions(file_log)
    return report_lines.join(small_side(versions, FILE_TABLE_MAX_ROWS), VERSION_KEY)


def validate_report_files(report_lines: DataFrame, file_log: DataFrame) -> DataFrame:
    """One row per current report file: header checks, date check, line counts and bad lines."""
    versions = current_report_versions(file_log)
    checks = header_layouts(report_lines, versions)
    bound = bound_data_lines(report_lines, versions)
    per_version = (
        quarantine_reason(bound)
        .groupBy(*VERSION_KEY)
        .agg(F.count(F.lit(1)).alias("n_data_lines"),
             F.count(F.col("reason")).alias("n_bad_lines"))
    )
    return (
        versions.join(checks.drop("report_date"), VERSION_KEY, "left")
        .join(per_version, VERSION_KEY, "left")
        .select(
            "source", "file_name", "report_date",
            F.col("n_columns"),
            ((F.col("pos_province") > 0) & (F.col("pos_country") > 0)
             & (F.col("pos_confirmed") > 0) & (F.col("pos_deaths") > 0)).alias("layout_ok"),
            (F.col("pos_active") > 0).alias("has_active"),
            F.col("report_date").isNotNull().alias("date_ok"),
            F.coalesce(F.col("n_data_lines"), F.lit(0)).cast("bigint").alias("n_data_lines"),
            F.coalesce(F.col("n_bad_lines"), F.lit(0)).cast("bigint").alias("n_bad_lines"),
        )
    )


def report_layout_census(report_lines: DataFrame, file_log: DataFrame) -> DataFrame:
    """Current report files per distinct header, with the report-date range of each."""
    return (
        header_layouts(report_lines, current_report_versions(file_log))
        .groupBy("header")
        .agg(F.first("n_columns").alias("n_columns"),
             F.count(F.lit(1)).alias("n_files"),
             F.min("report_date").alias("first_date"),
             F.max("report_date").alias("last_date"))
    )


def duplicate_report_lines(report_lines: DataFrame, file_log: DataFrame) -> DataFrame:
    """Data lines that occur more than once within one current report file.

    Lines are first counted by a hash, which takes little memory; only those whose hash
    occurs more than once are compared as texts.
    """
    data = _current_lines(report_lines, file_log).filter((F.col("line_no") > 1) & (F.col("line") != ""))
    data = data.withColumn("hash", F.xxhash64("source", "file_name", "line"))
    repeated = data.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash")
    return (
        data.join(small_side(repeated), "hash", "left_semi").groupBy("source", "file_name", "line")
        .agg(F.count(F.lit(1)).alias("n_copies"), F.min("line_no").cast("int").alias("first_line_no"))
        .filter(F.col("n_copies") > 1)
    )


def late_report_files(file_log: DataFrame, min_days: int = 2) -> DataFrame:
    """Added or revised versions of dated report files that arrived `min_days` or more after their date."""
    events = (
        distinct_events(file_log)
        .filter(F.col("action").isin("added", "revised") & F.col("file_name").rlike(REPORT_NAME))
        .withColumn("report_date", report_date(F.col("file_name")))
        .withColumn("days_late", F.datediff(utc_date(F.col("fetched_at")), F.col("report_date")).cast("int"))
    )
    return events.filter(F.col("days_late") >= min_days).select(
        "source", "file_name", "fetched_at", "report_date", "action", "days_late"
    )


def version_totals(report_lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Per file version: sums of confirmed and deaths over all parsed rows, and the row count."""
    return (
        parse_versions(report_lines, versions)
        .groupBy(*VERSION_KEY)
        .agg(sum0("confirmed").alias("confirmed"), sum0("deaths").alias("deaths"),
             F.count(F.lit(1)).alias("rows"))
    )


def _report_versions(file_log: DataFrame) -> DataFrame:
    """Distinct added/revised versions of report files (names ending in .csv)."""
    return (
        distinct_events(file_log)
        .filter(F.col("action").isin("added", "revised") & F.col("file_name").endswith(".csv"))
        .groupBy(*VERSION_KEY)
        .agg(F.max(F.col("action") == "revised").alias("is_revision"))
        .withColumn("report_date", report_date(F.col("file_name")))
    )


def file_revision_changes(report_lines: DataFrame, file_log: DataFrame) -> DataFrame:
    """Each revised report version next to the version it replaced: totals before and after."""
    versions = _report_versions(file_log).withColumn(
        "prev_fetched_at",
        F.lag("fetched_at").over(Window.partitionBy(*FILE_KEY).orderBy("fetched_at")),
    )
    totals = version_totals(report_lines, versions.select(*VERSION_KEY, "report_date"))
    after = totals.select(*VERSION_KEY, *[F.col(c).alias(f"{c}_after") for c in ("confirmed", "deaths", "rows")])
    before = totals.select(
        *FILE_KEY, F.col("fetched_at").alias("prev_fetched_at"),
        *[F.col(c).alias(f"{c}_before") for c in ("confirmed", "deaths", "rows")],
    )
    revised = versions.filter("is_revision").select(*VERSION_KEY, "prev_fetched_at")
    out = revised.join(after, VERSION_KEY, "left").join(before, [*FILE_KEY, "prev_fetched_at"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "source", "file_name", "fetched_at", "prev_fetched_at",
        F.col("confirmed_before"), F.coalesce(F.col("confirmed_after"), zero).alias("confirmed_after"),
        F.col("deaths_before"), F.coalesce(F.col("deaths_after"), zero).alias("deaths_after"),
        F.when(F.col("prev_fetched_at").isNotNull(), F.coalesce(F.col("rows_before"), zero)).alias("rows_before"),
        F.coalesce(F.col("rows_after"), zero).alias("rows_after"),
    ).withColumns({
        "confirmed_before": F.when(F.col("prev_fetched_at").isNotNull(), F.coalesce(F.col("confirmed_before"), zero)),
        "deaths_before": F.when(F.col("prev_fetched_at").isNotNull(), F.coalesce(F.col("deaths_before"), zero)),
    })


def missing_report_dates(file_log: DataFrame) -> DataFrame:
    """Calendar dates between the first and last report dates on which no current report file exists."""
    dates = (
        file_inventory(file_log).filter(F.col("is_report") & F.col("report_date").isNotNull())
        .select(F.col("report_date").alias("d")).distinct()
    )
    # One row per present date with the next present date; the set holds one row per
    # calendar day at most, so this window stays small however many files exist.
    nxt = dates.withColumn("next_d", F.lead("d").over(Window.orderBy("d")))
    gaps = nxt.filter(F.datediff(F.col("next_d"), F.col("d")) > 1)
    return gaps.select(
        F.explode(F.sequence(F.date_add(F.col("d"), 1), F.date_sub(F.col("next_d"), 1))).alias("missing_date"),
        F.col("d").alias("prev_date"),
    )


def withdrawn_report_files(report_lines: DataFrame, file_log: DataFrame) -> DataFrame:
    """Files whose current event is a removal, with what their last version held."""
    removed = current_events(file_log).filter(F.col("action") == "removed").select(
        *FILE_KEY, F.col("fetched_at").alias("Removed_at")
    )
    versions = distinct_events(file_log).filter(F.col("action").isin("added", "revised")).select(
        *FILE_KEY, F.col("fetched_at").alias("v_at")
    )
    last = (
        removed.join(versions, FILE_KEY, "left")
        .groupBy(*FILE_KEY, "Removed_at")
        .agg(F.max(F.when(F.col("v_at") < F.col("Removed_at"), F.col("v_at"))).alias("Last_version_at"))
        .withColumn("is_report", F.col("file_name").endswith(".csv"))
    )
    wanted = last.filter(F.col("is_report") & F.col("Last_version_at").isNotNull()).select(
        *FILE_KEY, F.col("Last_version_at").alias("fetched_at"),
        report_date(F.col("file_name")).alias("report_date"),
    )
    totals = version_totals(report_lines, wanted).withColumnRenamed("fetched_at", "Last_version_at")
    zero = F.lit(0).cast("bigint")
    return last.join(totals, [*FILE_KEY, "Last_version_at"], "left").select(
        "source", "file_name", "is_report", "Removed_at", "Last_version_at",
        F.coalesce(F.col("rows"), zero).alias("Data_rows"),
        F.coalesce(F.col("confirmed"), zero).alias("Confirmed_sum"),
        F.coalesce(F.col("deaths"), zero).alias("Deaths_sum"),
    )


def report_arrival_lag_stats(file_log: DataFrame) -> DataFrame:
    """Per desk folder: how many hours after its report date each present report file first arrived."""
    present = file_inventory(file_log).filter(F.col("is_report") & F.col("report_date").isNotNull()).select(
        *FILE_KEY, "report_date"
    )
    first = (
        distinct_events(file_log).filter(F.col("action").isin("added", "revised"))
        .groupBy(*FILE_KEY).agg(F.min("fetched_at").alias("first_at"))
    )
    lag = present.join(first, FILE_KEY).withColumn(
        "lag_hours",
        (F.unix_micros(F.col("first_at")) - utc_midnight_micros(F.col("report_date"))).cast("double") / 3.6e9,
    )
    return lag.groupBy("source").agg(
        F.count(F.lit(1)).alias("Files"),
        F.min("lag_hours").alias("Min_lag"),
        F.median("lag_hours").alias("Median_lag"),
        F.max("lag_hours").alias("Max_lag"),
        F.count(F.when(F.col("lag_hours") > 48, 1)).alias("Over_48h"),
    )


def cross_source_disagreement(parsed: DataFrame) -> DataFrame:
    """Raw place labels reported for one date by two or more desk folders with different counts."""
    per_source = parsed.groupBy("report_date", "country_region", "province_state", "source").agg(
        sum0("confirmed").alias("c"), sum0("deaths").alias("d")
    )
    return (
        per_source.groupBy("report_date", "country_region", "province_state")
        .agg(F.count(F.lit(1)).alias("Sources"),
             F.min("c").alias("Min_confirmed"), F.max("c").alias("Max_confirmed"),
             F.min("d").alias("Min_deaths"), F.max("d").alias("Max_deaths"))
        .filter((F.col("Sources") >= 2)
                & ((F.col("Min_confirmed") != F.col("Max_confirmed")) | (F.col("Min_deaths") != F.col("Max_deaths"))))
    )


def approx_raw_labels_per_source(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per desk folder: estimated distinct raw countries and (country, province) pairs (HyperLogLog++)."""
    return parsed.groupBy("source").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.approx_count_distinct("country_region", rsd).alias("Est_countries"),
        F.approx_count_distinct(F.struct("country_region", "province_state"), rsd).alias("Est_places"),
    )


def excluded_ship_rows(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw report rows that the ship and event exclusion removes."""
    return excluded_rows(raw, rules)


def _key_stats(geo: DataFrame) -> DataFrame:
    return geo.groupBy("Combined_Key").agg(
        F.count(F.lit(1)).alias("n_lookup_rows"), F.max(F.col("Lat").isNotNull()).alias("located")
    )


def place_label_mapping(raw: DataFrame, geo: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """How each surviving raw (country, province) pair is recoded, keyed and located."""
    pairs = exclude_ships(raw, rules).groupBy("Country_Region", "Province_State").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("Date").alias("first_date"), F.max("Date").alias("last_date")
    )
    mapped = recode_labels(
        pairs.withColumns({"raw_country": F.col("Country_Region"), "raw_province": F.col("Province_State")}),
        rules,
    )
    stats = small_side(_key_stats(geo.filter(F.col("Combined_Key").isNotNull())), LOOKUP_MAX_ROWS)
    return mapped.join(stats, "Combined_Key", "left").select(
        "raw_country", "raw_province",
        F.col("Country_Region").alias("country"), F.col("Province_State").alias("province"),
        "Combined_Key",
        F.coalesce(F.col("n_lookup_rows"), F.lit(0)).cast("bigint").alias("n_lookup_rows"),
        F.coalesce(F.col("located"), F.lit(False)).alias("located"),
        "n_rows", "first_date", "last_date",
    )


def unlocated_report_keys(raw: DataFrame, geo: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Keys the location join drops, with their rows, date range and largest confirmed count."""
    keyed = recode_labels(exclude_ships(raw, rules), rules)
    located = geo.filter(F.col("Lat").isNotNull() & F.col("Combined_Key").isNotNull()).select("Combined_Key").distinct()
    return (
        keyed.join(small_side(located, LOOKUP_MAX_ROWS), "Combined_Key", "left_anti")
        .groupBy("Combined_Key")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("Date").alias("first_date"),
             F.max("Date").alias("last_date"), F.max("Confirmed").alias("max_confirmed"))
    )


def unlocated_with_plain_form(raw: DataFrame, geo: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The unlocated keys with their rows, largest confirmed count and plain form; a NULL key is left out."""
    return unlocated_report_keys(raw, geo, rules).filter(F.col("Combined_Key").isNotNull()).select(
        F.col("Combined_Key").alias("text"), plain_form(F.col("Combined_Key")).alias("plain"), "n_rows", "max_confirmed"
    )


def located_with_plain_form(geo: DataFrame) -> DataFrame:
    """The distinct place keys with a latitude, and their plain form."""
    keys = geo.filter(F.col("Lat").isNotNull() & F.col("Combined_Key").isNotNull()).select("Combined_Key").distinct()
    return keys.select(F.col("Combined_Key").alias("key"), plain_form(F.col("Combined_Key")).alias("form"))


def suggest_place_matches(unlocated: DataFrame, located: DataFrame) -> DataFrame:
    """Each unlocated key with the lookup key that needs the fewest edits, to find missing cleaning rules.

    Takes the two tables that `unlocated_with_plain_form` and `located_with_plain_form` return.
    """
    matches = nearest_texts(unlocated.select("text", "plain"), located)
    return unlocated.join(matches, "text", "left").select(
        F.col("text").alias("Combined_Key"), F.col("key").alias("Suggested_key"), F.col("distance").alias("Distance"),
        "n_rows", "max_confirmed",
    )


def duplicate_lookup_keys(place_lookup: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Place keys carried by two or more lookup rows."""
    keyed = place_lookup.withColumn("Combined_Key", recode(F.col("combined_key"), rules.lookup_key_fixes))
    return (
        keyed.groupBy("Combined_Key")
        .agg(F.count(F.lit(1)).alias("n_rows"),
             F.array_sort(F.collect_list("uid")).alias("uids"),
             ((F.count("population") == F.count(F.lit(1))) & (F.min("population") == F.max("population"))).alias("same_population"))
        .filter(F.col("n_rows") >= 2)
        .withColumn("same_population", F.coalesce(F.col("same_population"), F.lit(False)))
    )


def negative_new_case_days(daily: DataFrame) -> DataFrame:
    """Country days whose new cases or new deaths are negative."""
    return daily.filter((F.col("New_cases") < 0) | (F.col("New_deaths") < 0)).select(
        "Date", "Country_Region", "Confirmed", "New_cases", "New_deaths"
    )


def country_reporting_gaps(daily: DataFrame) -> DataFrame:
    """Consecutive report dates of a country that are more than one day apart."""
    prev = F.lag("Date").over(Window.partitionBy("Country_Region").orderBy("Date"))
    return (
        daily.select("Country_Region", "Date", prev.alias("prev_date"))
        .withColumn("gap_days", F.datediff(F.col("Date"), F.col("prev_date")).cast("int"))
        .filter(F.col("gap_days") > 1)
        .select("Country_Region", "prev_date", "Date", "gap_days")
    )


def stopped_reporting_countries(daily: DataFrame) -> DataFrame:
    """Countries whose last report is earlier than the latest report date overall."""
    overall = daily.select(F.max("Date")).scalar()
    per_country = daily.groupBy("Country_Region").agg(
        F.max("Date").alias("last_date"), F.max_by("Confirmed", "Date").alias("Confirmed")
    )
    return (
        per_country.filter(F.col("last_date") < overall)
        .select("Country_Region", "last_date",
                F.datediff(overall, F.col("last_date")).cast("int").alias("days_silent"), "Confirmed")
    )


def countries_without_geography(daily: DataFrame, geo: DataFrame) -> DataFrame:
    """Countries of the daily series lacking a country-level lookup row or its population."""
    stats = geo.filter(F.col("Combined_Key").isNotNull()).groupBy("Combined_Key").agg(
        F.count(F.lit(1)).alias("n_geo"), F.count("Population").alias("n_pop")
    )
    countries = daily.groupBy("Country_Region").agg(F.count(F.lit(1)).alias("n_dates"))
    joined = countries.join(small_side(stats, LOOKUP_MAX_ROWS),
                            countries["Country_Region"] == stats["Combined_Key"], "left")
    reason = F.when(F.col("n_geo").isNull(), "no_lookup_row").when(F.col("n_pop") == 0, "no_population")
    return joined.select("Country_Region", reason.alias("reason"), "n_dates").filter(F.col("reason").isNotNull())

