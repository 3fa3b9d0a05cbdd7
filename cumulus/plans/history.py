"""Point-in-time views of the country series, rebuilt from the arrival log.

`as_of_country_daily` restricts both inputs to what was fetched by a moment and
runs the normal pipeline.  `country_daily_history` avoids replaying the pipeline
once per event: a country's total for a date is a sum over the file versions
current for that date, so each version's contribution is computed once, and added
and taken back when the version starts and ends to be current.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.operators.cleaning import exclude_ships, recode_labels
from cumulus.operators.joins import FILE_TABLE_MAX_ROWS, small_side
from cumulus.operators.series import MEASURES, grouped_sum0
from cumulus.plans import dashboard as dash
from cumulus.rules import DEFAULT_RULES, CleaningRules
from cumulus.sources.report_files import VERSION_KEY, restrict_log, version_intervals
from cumulus.sources.report_lines import parse_versions


def as_of_country_daily(report_lines: DataFrame, file_log: DataFrame, geo: DataFrame, as_of: Column) -> DataFrame:
    """The country daily series computed only from events and lines fetched at or before `as_of`."""
    lines = report_lines.filter(F.col("fetched_at") <= as_of)
    raw = dash.ingest_reports(lines, restrict_log(file_log, as_of))
    return dash.country_daily(dash.clean_reports(raw, geo), geo)


def version_country_contributions(report_lines: DataFrame, file_log: DataFrame, geo: DataFrame,
                                  rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Per report-file version that was ever current, and country: its summed located counts.

    Rows are cleaned and located exactly as the pipeline does (exclusion on raw
    labels, recodes, key, located lookup rows with their multiplicity), so that
    summing contributions over the versions current at a moment gives that
    moment's country totals.
    """
    versions = version_intervals(file_log).filter("is_report").select(*VERSION_KEY, "report_date", "valid_from", "valid_to")
    parsed = parse_versions(report_lines, versions.select(*VERSION_KEY, "report_date")).select(
        *VERSION_KEY,
        F.col("report_date").alias("Date"),
        F.col("country_region").alias("Country_Region"),
        F.col("province_state").alias("Province_State"),
        F.col("confirmed").alias("Confirmed"),
        F.col("deaths").alias("Deaths"),
        F.col("active").alias("Active"),
    )
    keyed = recode_labels(exclude_ships(parsed, rules), rules)
    located = dash.locate(keyed, geo).filter(F.col("Country_Region").isNotNull())
    per_version = grouped_sum0(located, [*VERSION_KEY, "Date", "Country_Region"])
    spans = small_side(versions.select(*VERSION_KEY, "valid_from", "valid_to"), FILE_TABLE_MAX_ROWS)
    return per_version.join(spans, VERSION_KEY)


def country_daily_history(contributions: DataFrame) -> DataFrame:
    """Every value of the country daily table with the span of time in which it held.

    A version adds its counts when it becomes current and takes them back when it
    is replaced or removed.  A sweep over these moments, per country and date,
    gives the state after each; neighbouring equal states are one span.  Valid_to
    is NULL while a span lasts.
    """
    key = ["Country_Region", "Date"]
    start = F.struct(F.col("valid_from").alias("at"), F.lit(1).cast("bigint").alias("sign"))
    end = F.struct(F.col("valid_to").alias("at"), F.lit(-1).cast("bigint").alias("sign"))
    moves = contributions.select(*key, *MEASURES, F.inline(F.array(start, end))).filter("at IS NOT NULL")
    steps = moves.groupBy(*key, "at").agg(
        F.sum("sign").alias("versions"), *[F.sum(F.col("sign") * F.col(m)).alias(m) for m in MEASURES]
    )
    by_time = Window.partitionBy(*key).orderBy("at")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    states = steps.select(
        *key, "at", (F.sum("versions").over(so_far) > 0).alias("present"), *[F.sum(m).over(so_far).alias(m) for m in MEASURES]
    )
    state = F.struct("present", *MEASURES)
    changes = states.withColumn("same", state.eqNullSafe(F.lag(state).over(by_time))).filter("NOT same")
    return changes.withColumn("Valid_to", F.lead("at").over(by_time)).filter("present").select(
        *key, F.col("at").alias("Valid_from"), "Valid_to", *MEASURES
    )


def first_vs_final_country_counts(history: DataFrame) -> DataFrame:
    """Per (country, date) that the daily table now holds: the counts first published next to the current ones."""
    lasting = F.col("Valid_to").isNull()
    published = history.groupBy("Country_Region", "Date").agg(
        F.min("Valid_from").alias("First_seen"),
        *[F.min_by(m, "Valid_from").alias(f"First_{m.lower()}") for m in ("Confirmed", "Deaths")],
        *[F.max(F.when(lasting, F.col(m))).alias(f"Final_{m.lower()}") for m in ("Confirmed", "Deaths")],
    )
    return published.filter(F.col("Final_confirmed").isNotNull()).select(
        "*",
        (F.col("Final_confirmed") - F.col("First_confirmed")).alias("Confirmed_change"),
        (F.col("Final_deaths") - F.col("First_deaths")).alias("Deaths_change"),
    )


def midpoint_of_log(file_log: DataFrame) -> Column:
    """A moment halfway between the first and last logged events (a scalar subquery)."""
    span = file_log.select(
        F.timestamp_micros(
            ((F.unix_micros(F.min("fetched_at")) + F.unix_micros(F.max("fetched_at"))) / 2).cast("bigint")
        )
    )
    return span.scalar()
