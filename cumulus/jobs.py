"""Ready-to-run jobs: each takes a SparkSession and the folder holding the feed tables.

Every job reads the four feed tables (report_lines, file_log, place_lookup,
continent_lookup) from `folder` as Parquet and returns a DataFrame.  The report lines are
parsed once: the first job stores the parsed rows under the session's shared folder,
and later ones parse only what has arrived since.  Jobs that say so write tables of
their own there as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.plans import analytics, audits, details, forecast, history, hotspots, publish, rule_impact
from cumulus.plans import dashboard as dash
from cumulus.rules import DEFAULT_CONVENTIONS, DEFAULT_RULES, CleaningRules, Conventions
from cumulus.session import has_shared_dir, job_dir
from cumulus.sources import parsed_store, report_files, report_folder, report_lines, sinks
from cumulus.sources.tables import Feed, table_path
from cumulus.streaming import feed_stream


def _once(build):
    """Build a plan once per Dashboard, so shared steps (and their size checks) are reused."""
    name = build.__name__

    def get(self):
        if name not in self._plans:
            self._plans[name] = build(self)
        return self._plans[name]

    get.__doc__ = build.__doc__
    return get


class Dashboard:
    """The pipeline's intermediate tables over one feed, built lazily and shared by the jobs."""

    def __init__(self, feed: Feed, conventions: Conventions = DEFAULT_CONVENTIONS, rules: CleaningRules = DEFAULT_RULES,
                 folder: str | None = None, parsed: DataFrame | None = None):
        self.feed = feed
        self.folder = folder
        self.conventions = conventions
        self.rules = rules
        # Rows that are parsed already take the place of those of the feed's lines.
        self._plans: dict[str, DataFrame] = {} if parsed is None else {"parsed": parsed}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, conventions: Conventions = DEFAULT_CONVENTIONS,
             rules: CleaningRules = DEFAULT_RULES) -> "Dashboard":
        return cls(Feed.load(spark, folder), conventions, rules, folder)

    @_once
    def parsed(self) -> DataFrame:
        """The typed report rows: the stored table, brought up to date first.

        A feed without a folder, or a session without a shared one, has no place for the table, so its lines
        are parsed on the spot.
        """
        feed, spark = self.feed, self.feed.report_lines.sparkSession
        if self.folder is None or not has_shared_dir(spark):
            return report_lines.parse_report_rows(feed.report_lines, feed.file_log)
        return parsed_store.refresh_parsed_reports(
            spark, feed.report_lines, feed.file_log, job_dir(spark, "parsed_reports", self.folder),
            {name: table_path(self.folder, name) for name in (parsed_store.LINES, parsed_store.LOG)},
        )

    @_once
    def geo(self) -> DataFrame:
        return dash.geo_lookup(self.feed.place_lookup, self.feed.continent_lookup, self.rules, self.conventions)

    @_once
    def raw(self) -> DataFrame:
        return dash.ingest_parsed(self.parsed(), self.conventions)

    @_once
    def cleaned(self) -> DataFrame:
        return dash.clean_reports(self.raw(), self.geo(), self.rules, self.conventions)

    @_once
    def daily(self) -> DataFrame:
        return dash.country_daily(self.cleaned(), self.geo(), self.conventions)

    @_once
    def latest(self) -> DataFrame:
        return dash.country_latest(self.daily(), self.conventions)

    @_once
    def totals(self) -> DataFrame:
        return dash.world_totals(self.daily(), self.conventions)

    @_once
    def history(self) -> DataFrame:
        feed = self.feed
        return history.country_daily_history(
            history.version_country_contributions(feed.report_lines, feed.file_log, self.geo(), self.rules)
        )

    @_once
    def province_daily(self) -> DataFrame:
        return dash.province_daily(self.cleaned(), self.conventions)


def build_geo_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return Dashboard.load(spark, folder).geo()


def stored(spark: SparkSession, folder: str, name: str, df: DataFrame) -> DataFrame:
    """Write `df` as the new current version of table `name` for this feed, and read it back."""
    return spark.read.parquet(sinks.publish_version(spark, job_dir(spark, "tables", folder), name, df))


def ingest_daily_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The raw report table; the unreadable and short lines are also written aside as table quarantine."""
    d = Dashboard.load(spark, folder)
    stored(spark, folder, "quarantine", report_lines.quarantine_bad_report_rows(d.feed.report_lines, d.feed.file_log))
    return d.raw()


def clean_daily_reports(spark: SparkSession, folder: str) -> DataFrame:
    return Dashboard.load(spark, folder).cleaned()


def country_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Computed and written as table country_daily (a new version under the job folder)."""
    return stored(spark, folder, "country_daily", Dashboard.load(spark, folder).daily()).orderBy("Country_Region", "Date")


def country_latest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Computed and written as table country_latest (a new version under the job folder)."""
    return stored(spark, folder, "country_latest", Dashboard.load(spark, folder).latest()).orderBy("Country_Region")


def world_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Computed and written as table daily_total (a new version under the job folder)."""
    return stored(spark, folder, "daily_total", Dashboard.load(spark, folder).totals()).orderBy("Date")


def province_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    return Dashboard.load(spark, folder).province_daily()


def county_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per county and report date, which the country tables sum away."""
    feed = Feed.load(spark, folder)
    parsed = report_lines.parse_more_fields(feed.report_lines, feed.file_log, details.COUNTY_FIELDS)
    return details.county_daily(parsed).select(
        "Date", "Country_Region", "Province_State", "Admin2", "FIPS", "Confirmed", "Deaths", "New_cases", "New_deaths"
    )


def country_active_series(spark: SparkSession, folder: str) -> DataFrame:
    """Active cases per country and report date, also for reports that only give recovered cases."""
    d = Dashboard.load(spark, folder)
    parsed = report_lines.parse_more_fields(d.feed.report_lines, d.feed.file_log, details.RECOVERED_FIELD)
    return details.country_active(parsed, d.geo()).select("Country_Region", "Date", "Confirmed", "Active", "Active_change")


def trace_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which published figure every report line went into, or why it was left out."""
    d = Dashboard.load(spark, folder)
    return details.trace_lines(d.parsed(), d.geo())


# --- feed and file audits -------------------------------------------------------------------

def report_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return report_files.file_inventory(Feed.load(spark, folder).file_log)


def parse_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Dashboard.load(spark, folder).parsed()


def store_parsed_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the stored table of parsed reports up to date; returns its report dates."""
    d = Dashboard.load(spark, folder)
    return parsed_store.stored_dates(d.parsed(), d.feed.file_log)


def quarantine_bad_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bad lines of the current report files, written as the side table quarantine."""
    feed = Feed.load(spark, folder)
    return stored(spark, folder, "quarantine", report_lines.quarantine_bad_report_rows(feed.report_lines, feed.file_log))


def validate_report_files(spark: SparkSession, folder: str) -> DataFrame:
    feed = Feed.load(spark, folder)
    return audits.validate_report_files(feed.report_lines, feed.file_log)


def report_layout_census(spark: SparkSession, folder: str) -> DataFrame:
    feed = Feed.load(spark, folder)
    return audits.report_layout_census(feed.report_lines, feed.file_log)


def duplicate_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    feed = Feed.load(spark, folder)
    return audits.duplicate_report_lines(feed.report_lines, feed.file_log)


def late_report_files(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_report_files(Feed.load(spark, folder).file_log)


def file_revision_changes(spark: SparkSession, folder: str) -> DataFrame:
    feed = Feed.load(spark, folder)
    return audits.file_revision_changes(feed.report_lines, feed.file_log)


def missing_report_dates(spark: SparkSession, folder: str) -> DataFrame:
    return audits.missing_report_dates(Feed.load(spark, folder).file_log)


def withdrawn_report_files(spark: SparkSession, folder: str) -> DataFrame:
    feed = Feed.load(spark, folder)
    return audits.withdrawn_report_files(feed.report_lines, feed.file_log)


def report_arrival_lag_stats(spark: SparkSession, folder: str) -> DataFrame:
    return audits.report_arrival_lag_stats(Feed.load(spark, folder).file_log)


def cross_source_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    return audits.cross_source_disagreement(parse_report_rows(spark, folder))


def approx_raw_labels_per_source(spark: SparkSession, folder: str) -> DataFrame:
    return audits.approx_raw_labels_per_source(parse_report_rows(spark, folder))


def excluded_ship_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.excluded_ship_rows(Dashboard.load(spark, folder).raw())


def place_label_mapping(spark: SparkSession, folder: str) -> DataFrame:
    d = Dashboard.load(spark, folder)
    return audits.place_label_mapping(d.raw(), d.geo())


def unlocated_report_keys(spark: SparkSession, folder: str) -> DataFrame:
    d = Dashboard.load(spark, folder)
    return audits.unlocated_report_keys(d.raw(), d.geo())


def duplicate_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_lookup_keys(Feed.load(spark, folder).place_lookup)


def negative_new_case_days(spark: SparkSession, folder: str) -> DataFrame:
    return audits.negative_new_case_days(Dashboard.load(spark, folder).daily())


def country_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return audits.country_reporting_gaps(Dashboard.load(spark, folder).daily())


def stopped_reporting_countries(spark: SparkSession, folder: str) -> DataFrame:
    return audits.stopped_reporting_countries(Dashboard.load(spark, folder).daily())


def countries_without_geography(spark: SparkSession, folder: str) -> DataFrame:
    d = Dashboard.load(spark, folder)
    return audits.countries_without_geography(d.daily(), d.geo())


# --- analytics ------------------------------------------------------------------------------

def rolling_week_new_cases(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rolling_week_new_cases(Dashboard.load(spark, folder).daily())


def country_peak_new_cases(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.country_peak_new_cases(Dashboard.load(spark, folder).daily())


def country_first_case_dates(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.country_first_case_dates(Dashboard.load(spark, folder).daily())


def days_since_first_case_series(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.days_since_first_case_series(Dashboard.load(spark, folder).daily())


def country_weekly_new_cases(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.country_weekly_new_cases(Dashboard.load(spark, folder).daily())


def country_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.country_monthly_summary(Dashboard.load(spark, folder).daily())


def continent_top_incidence(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.continent_top_incidence(Dashboard.load(spark, folder).latest())


def top_countries_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_countries_per_capita(Dashboard.load(spark, folder).latest())


def province_latest_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.province_latest_summary(Dashboard.load(spark, folder).cleaned())


def continent_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.continent_daily_totals(Dashboard.load(spark, folder).daily())


def continent_share_of_cases(spark: SparkSession, folder: str) -> DataFrame:
    d = Dashboard.load(spark, folder)
    return analytics.continent_share_of_cases(analytics.continent_daily_totals(d.daily()), d.totals())


def continent_latest_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.continent_latest_summary(Dashboard.load(spark, folder).latest())


def growth_rate_fit(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.growth_rate_fit(Dashboard.load(spark, folder).daily())


def approx_new_cases_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_new_cases_quantiles(Dashboard.load(spark, folder).daily())


def continent_monthly_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.continent_monthly_pivot(Dashboard.load(spark, folder).daily())


def population_reporting_coverage(spark: SparkSession, folder: str) -> DataFrame:
    d = Dashboard.load(spark, folder)
    return analytics.population_reporting_coverage(d.daily(), d.feed.place_lookup)


def weekday_reporting_pattern(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.weekday_reporting_pattern(Dashboard.load(spark, folder).daily())


def country_change_over_reports(spark: SparkSession, folder: str, n: int = 14) -> DataFrame:
    return analytics.country_change_over_reports(Dashboard.load(spark, folder).daily(), n)


def calendar_filled_country_series(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.calendar_filled_country_series(Dashboard.load(spark, folder).daily())


def week_over_week_change(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.week_over_week_change(calendar_filled_country_series(spark, folder))


def case_death_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.case_death_correlation(calendar_filled_country_series(spark, folder))


def monotone_cumulative_repair(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monotone_cumulative_repair(Dashboard.load(spark, folder).daily())


def doubling_time_series(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.doubling_time_series(Dashboard.load(spark, folder).daily())


def daily_country_rank(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_country_rank(Dashboard.load(spark, folder).daily())


def province_share_of_country(spark: SparkSession, folder: str) -> DataFrame:
    d = Dashboard.load(spark, folder)
    cleaned = d.cleaned()
    return analytics.province_share_of_country(cleaned, analytics.province_latest_summary(cleaned), d.latest())


def continent_country_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.continent_country_rollup(Dashboard.load(spark, folder).latest())


def approx_countries_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_per_day(Dashboard.load(spark, folder).cleaned(), "Country_Region", "est_countries")


def approx_places_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_per_day(Dashboard.load(spark, folder).cleaned(), "Combined_Key", "est_places")


def country_incidence_series(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.country_incidence_series(Dashboard.load(spark, folder).daily())


def epidemic_wave_periods(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.epidemic_wave_periods(calendar_filled_country_series(spark, folder))


def reproduction_number_series(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.reproduction_number_series(calendar_filled_country_series(spark, folder))


def forecast_country_cases(spark: SparkSession, folder: str) -> DataFrame:
    calendar = stored(spark, folder, "calendar_filled_series", calendar_filled_country_series(spark, folder))
    return forecast.forecast_country_cases(calendar)


def regional_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    d = Dashboard.load(spark, folder)
    return hotspots.regional_hotspots(stored(spark, folder, "province_daily", d.province_daily()), d.geo())


# --- review of the cleaning rules -------------------------------------------------------------

def suggest_place_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The unlocated keys with the most similar key of the lookup; the keys are first written as table unlocated_keys."""
    d = Dashboard.load(spark, folder)
    return audits.suggest_place_matches(
        stored(spark, folder, "unlocated_keys", audits.unlocated_with_plain_form(d.raw(), d.geo(), d.rules)),
        stored(spark, folder, "located_keys", audits.located_with_plain_form(d.geo())),
    )


def cleaning_rule_impact(spark: SparkSession, folder: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """What each of `rules` does to the published figures."""
    d = Dashboard.load(spark, folder, rules=rules)
    return rule_impact.cleaning_rule_impact(d.raw(), d.geo(), rules)


# --- point-in-time views --------------------------------------------------------------------

def as_of_country_daily(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The series as it stood at `as_of` (a timestamp or Column); by default halfway through the log."""
    d = Dashboard.load(spark, folder)
    moment = history.midpoint_of_log(d.feed.file_log) if as_of is None else F.lit(as_of).cast("timestamp")
    return history.as_of_country_daily(d.feed.report_lines, d.feed.file_log, d.geo(), moment)


def country_daily_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every value the country daily table ever showed, and when; written as table country_daily_history."""
    d = Dashboard.load(spark, folder)
    return stored(spark, folder, "country_daily_history", d.history())


def first_vs_final_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    return history.first_vs_final_country_counts(Dashboard.load(spark, folder).history())


# --- publishing and streaming ---------------------------------------------------------------

def refresh_dashboard_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the three published tables; by default under the session's shared checkpoint folder."""
    out = out_dir or job_dir(spark, "dashboard_tables", folder)
    return publish.refresh_dashboard_tables(spark, Dashboard.load(spark, folder).daily(), out)


def publish_dashboard_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or job_dir(spark, "dashboard_csv", folder)
    return publish.publish_dashboard_csv(spark, Dashboard.load(spark, folder).daily(), out)


def dashboard_from_report_folders(spark: SparkSession, folders: dict[str, str], place_file: str, continent_file: str,
                                  out_dir: str, strict: bool = False) -> DataFrame:
    """Build the three published tables in `out_dir` from CSV files alone; returns country_daily.

    `folders` maps the name of each desk to the folder of its reports.  With
    `strict`, a report without a needed column or a real date in its name stops
    the job before any table is written.
    """
    feed = report_folder.read_report_folders(spark, folders, place_file, continent_file)
    if strict:
        report_folder.refuse_faulty_reports(spark, folders)
    daily = Dashboard(feed, parsed=report_folder.parse_report_folders(spark, folders)).daily()
    publish.refresh_dashboard_tables(spark, daily, out_dir)
    return publish.published_table(spark, out_dir, "country_daily")


def upsert_country_daily(spark: SparkSession, folder: str, state_dir: str | None = None, start=None) -> DataFrame:
    """Merge new events into the stored country daily table.

    On first use the stored table is built from the events up to `start` (by
    default halfway through the log) and the rest is merged; later runs merge
    whatever arrived since.
    """
    feed = Feed.load(spark, folder)
    state = state_dir or job_dir(spark, "country_daily_merge", folder)
    moment = history.midpoint_of_log(feed.file_log) if start is None else F.lit(start).cast("timestamp")
    return publish.upsert_country_daily(spark, feed, state, moment)


def stream_stage_report_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return feed_stream.stream_stage_report_files(spark, folder, out_dir or job_dir(spark, "stage_stream", folder))


def stream_match_file_arrivals(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return feed_stream.stream_match_file_arrivals(spark, folder, out_dir or job_dir(spark, "stage_stream", folder))


def stream_refresh_dashboard(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return feed_stream.stream_refresh_dashboard(spark, folder, out_dir or job_dir(spark, "dashboard_stream", folder))


def stream_late_file_alerts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return feed_stream.stream_late_file_alerts(spark, folder, out_dir or job_dir(spark, "late_alerts", folder))


def stream_arrival_monitor(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return feed_stream.stream_arrival_monitor(spark, folder, out_dir or job_dir(spark, "arrival_monitor", folder))
