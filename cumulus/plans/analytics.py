"""Analytics over the published series: smoothing, peaks, calendars, rankings, rates and roll-ups.

Inputs are the per-country daily series (one row per country and report date),
the province series, the latest-figure table and the world totals.  Windows are
partitioned by country or by date; both are bounded (by the calendar and by the
number of countries) however many report lines feed them.
"""

from __future__ import annotations

import math

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.dates import week_start
from cumulus.functions.ratios import per_scaled, percent_of, sum0
from cumulus.functions import sequences
from cumulus.functions.sequences import doubling_base, monotone_repair
from cumulus.operators.series import first_date_where, lookback, with_deltas

# The per-country kernels travel to the Python workers with the task, so the
# workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sequences)

CONTINENTS = ("Africa", "Asia", "Europe", "North America", "South America", "Oceania", "Antarctica")


def _days(c: str = "Date") -> Column:
    return F.unix_date(F.col(c))


def _by_country(order: Column | str = "Date") -> Window:
    return Window.partitionBy("Country_Region").orderBy(order)


def rolling_week_new_cases(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing `days`-calendar-day means of new cases and deaths per country (gaps not filled)."""
    w = _by_country(_days()).rangeBetween(-(days - 1), 0)
    return daily.select(
        "Country_Region", "Date",
        F.avg("New_cases").over(w).alias("New_cases_7d_avg"),
        F.avg("New_deaths").over(w).alias("New_deaths_7d_avg"),
        F.count(F.lit(1)).over(w).cast("int").alias("Rows_in_window"),
    )


def _peak(value: str) -> Column:
    """Largest non-null value with its earliest date, as a struct (value, -day)."""
    return F.max(F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), (-_days()).alias("nd"))))


def country_peak_new_cases(daily: DataFrame) -> DataFrame:
    """Per country: the largest daily new cases and deaths and the earliest dates they occurred."""
    peaks = daily.groupBy("Country_Region").agg(_peak("New_cases").alias("pc"), _peak("New_deaths").alias("pd"))
    return peaks.select(
        "Country_Region",
        F.col("pc.v").alias("Peak_new_cases"), F.date_from_unix_date(-F.col("pc.nd")).alias("Peak_date"),
        F.col("pd.v").alias("Peak_new_deaths"), F.date_from_unix_date(-F.col("pd.nd")).alias("Peak_deaths_date"),
    )


def country_first_case_dates(daily: DataFrame) -> DataFrame:
    """Per country: first report, first date with a case, first date with a death."""
    return daily.groupBy("Country_Region").agg(
        F.min("Date").alias("First_report"),
        first_date_where(F.col("Confirmed") > 0).alias("First_case"),
        first_date_where(F.col("Deaths") > 0).alias("First_death"),
    )


def days_since_first_case_series(daily: DataFrame) -> DataFrame:
    """Each country's rows from its first case on, numbered by days since that first case."""
    first_case = F.min(F.when(F.col("Confirmed") > 0, F.col("Date"))).over(Window.partitionBy("Country_Region"))
    return (
        daily.withColumn("First_case", first_case)
        .filter(F.col("First_case").isNotNull() & (F.col("Date") >= F.col("First_case")))
        .select(
            "Country_Region",
            F.datediff(F.col("Date"), F.col("First_case")).cast("int").alias("Day_number"),
            "Date", "Confirmed", "Deaths",
            per_scaled(F.col("Confirmed"), F.col("Population"), 1_000_000).alias("Cases_per_million"),
        )
    )


def country_weekly_new_cases(daily: DataFrame) -> DataFrame:
    """Per country and Monday-started week: summed deltas, week-end counts, report days."""
    return (
        daily.withColumn("Week_start", week_start(F.col("Date")))
        .groupBy("Country_Region", "Week_start")
        .agg(F.sum("New_cases").alias("New_cases"), F.sum("New_deaths").alias("New_deaths"),
             F.max_by("Confirmed", "Date").alias("Confirmed"), F.max_by("Deaths", "Date").alias("Deaths"),
             F.count(F.lit(1)).cast("int").alias("Report_days"))
    )


def country_monthly_summary(daily: DataFrame) -> DataFrame:
    """Per country and calendar month: month-end counts and the month's deltas."""
    return (
        daily.withColumn("Month", F.trunc("Date", "month"))
        .groupBy("Country_Region", "Month")
        .agg(F.max("Date").alias("Last_date"),
             *[F.max_by(c, "Date").alias(c) for c in ("Confirmed", "Deaths", "Active")],
             F.sum("New_cases").alias("New_cases"), F.sum("New_deaths").alias("New_deaths"))
    )


def continent_top_incidence(latest: DataFrame, k: int = 5) -> DataFrame:
    """Per continent, the `k` countries with the most cases per million (ties by name)."""
    w = Window.partitionBy("Continent").orderBy(F.col("Cases_per_million").desc(), F.col("Country_Region"))
    return (
        latest.filter(F.col("Continent").isNotNull() & F.col("Cases_per_million").isNotNull())
        .withColumn("Rank", F.row_number().over(w))
        .filter(F.col("Rank") <= k)
        .select("Continent", F.col("Rank").cast("int"), "Country_Region", "Cases_per_million", "Confirmed", "Population")
    )


def top_countries_per_capita(latest: DataFrame, k: int = 10) -> DataFrame:
    """The `k` countries with the most cases per million people, ranked."""
    ranked = latest.filter(F.col("Cases_per_million").isNotNull()).orderBy(
        F.col("Cases_per_million").desc(), F.col("Country_Region")
    ).limit(k)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.col("Cases_per_million").desc(), F.col("Country_Region"))).cast("int").alias("rank"),
        "Country_Region", "Cases_per_million", "Confirmed", "Population",
    )


def province_latest_summary(cleaned: DataFrame) -> DataFrame:
    """Per place key: counts on its latest report date with incidence and case fatality.

    Population and coordinates are those of the key's lookup row; where the
    lookup repeats a key, the row with the smallest (Population, Lat, Long).
    """
    geo = F.min(F.struct("Population", "Lat", "Long")).alias("g")
    per_day = cleaned.groupBy("Combined_Key", "Date").agg(
        *[sum0(c).alias(c) for c in ("Confirmed", "Deaths", "Active")], geo,
    )
    latest = per_day.groupBy("Combined_Key").agg(
        F.max("Date").alias("Last_date"),
        *[F.max_by(c, "Date").alias(c) for c in ("Confirmed", "Deaths", "Active")],
        F.min("g").alias("g"),
    ).select("*", "g.Population", "g.Lat", "g.Long")
    return latest.select(
        "Combined_Key", "Last_date", "Confirmed", "Deaths", "Active", "Population", "Lat", "Long",
        per_scaled(F.col("Confirmed"), F.col("Population"), 100_000).alias("Incidence_Rate"),
        percent_of(F.col("Deaths"), F.col("Confirmed")).alias("Case_Fatality_pc"),
    )


def continent_daily_totals(daily: DataFrame) -> DataFrame:
    """Per continent (NULL included) and report date: summed counts and deltas, reporting countries."""
    return daily.groupBy("Date", "Continent").agg(
        *[sum0(c).alias(c) for c in ("Confirmed", "Deaths", "New_cases", "New_deaths")],
        F.count(F.lit(1)).alias("No_countries"),
    )


def continent_share_of_cases(continent_daily: DataFrame, totals: DataFrame) -> DataFrame:
    """Each continent's share of the world's confirmed cases and deaths per report date."""
    world = totals.select("Date", F.col("Confirmed").alias("wc"), F.col("Deaths").alias("wd"))
    return continent_daily.join(world, "Date", "left").select(
        "Date", "Continent", "Confirmed", "Deaths",
        F.try_divide(F.col("Confirmed").cast("double"), F.col("wc").cast("double")).alias("Share_confirmed"),
        F.try_divide(F.col("Deaths").cast("double"), F.col("wd").cast("double")).alias("Share_deaths"),
    )


def continent_latest_summary(latest: DataFrame) -> DataFrame:
    """Per continent (NULL included): latest country figures summed, population, deaths per 100."""
    return (
        latest.groupBy("Continent")
        .agg(sum0("Confirmed").alias("Confirmed"), sum0("Deaths").alias("Deaths"),
             F.sum("Population").alias("Population"), F.count(F.lit(1)).alias("No_countries"))
        .withColumn("Deaths_per_100", per_scaled(F.col("Deaths"), F.col("Confirmed"), 100))
    )


def growth_rate_fit(daily: DataFrame, window_days: int = 13) -> DataFrame:
    """Per country: least-squares slope of ln(Confirmed) over its last `window_days`+1 days, and doubling time."""
    last = F.max("Date").over(Window.partitionBy("Country_Region"))
    used = (F.col("Date") >= F.date_sub(F.col("_last"), window_days)) & (F.col("Confirmed") > 0)
    y = F.when(used, F.log(F.col("Confirmed").cast("double")))
    x = F.when(used, _days().cast("double"))
    fit = daily.withColumn("_last", last).groupBy("Country_Region").agg(
        F.count(F.when(used, 1)).cast("int").alias("Points"),
        F.regr_slope(y, x).alias("Growth_rate"),
    )
    return fit.withColumn(
        "Growth_rate", F.when((F.col("Points") >= 2) & ~F.isnan(F.col("Growth_rate")), F.col("Growth_rate"))
    ).withColumn(
        "Doubling_days", F.when(F.col("Growth_rate") > 0, F.lit(math.log(2.0)) / F.col("Growth_rate"))
    )


def approx_new_cases_quantiles(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per continent: approximate quartiles and 90th percentile of daily new cases (rank error 1/accuracy)."""
    q = F.percentile_approx("New_cases", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        daily.filter(F.col("New_cases").isNotNull())
        .groupBy("Continent")
        .agg(F.count(F.lit(1)).alias("Rows"), q.alias("q"))
        .select("Continent", "Rows", *[F.col("q")[i].alias(n) for i, n in enumerate(("P25", "P50", "P75", "P90"))])
    )


def continent_monthly_pivot(daily: DataFrame) -> DataFrame:
    """One row per month, one new-cases column per continent plus Unknown and World."""
    cont = F.col("Continent")
    cols = [sum0(F.when(cont == c, F.col("New_cases"))).alias(c.replace(" ", "_")) for c in CONTINENTS]
    unknown = sum0(F.when(cont.isNull() | ~cont.isin(*CONTINENTS), F.col("New_cases"))).alias("Unknown")
    return (
        daily.withColumn("Month", F.trunc("Date", "month"))
        .groupBy("Month")
        .agg(*cols, unknown, sum0("New_cases").alias("World"))
    )


def population_reporting_coverage(daily: DataFrame, place_lookup: DataFrame) -> DataFrame:
    """Per report date: countries reporting and the share of the lookup's population they hold."""
    world = place_lookup.filter(F.col("province_state").isNull()).select(
        F.coalesce(F.sum("population"), F.lit(0)).cast("bigint")
    ).scalar()
    per_day = daily.groupBy("Date").agg(
        F.count(F.lit(1)).alias("Reporting_countries"), sum0("Population").alias("Covered_population")
    )
    return per_day.withColumn(
        "Coverage_pct", F.try_divide(F.lit(100.0) * F.col("Covered_population"), world.cast("double"))
    )


def weekday_reporting_pattern(daily: DataFrame) -> DataFrame:
    """Per country and ISO weekday: reports, mean new cases and share of the country's new cases."""
    by_day = (
        daily.filter(F.col("New_cases").isNotNull())
        .withColumn("Weekday", ((F.dayofweek("Date") + 5) % 7 + 1).cast("int"))
        .groupBy("Country_Region", "Weekday")
        .agg(F.count(F.lit(1)).alias("Reports"), F.avg("New_cases").alias("Mean_new_cases"),
             F.sum("New_cases").alias("_s"))
    )
    total = F.sum("_s").over(Window.partitionBy("Country_Region"))
    return by_day.withColumn("Share_pct", F.try_divide(F.lit(100.0) * F.col("_s"), total.cast("double"))).drop("_s")


def country_change_over_reports(daily: DataFrame, n: int) -> DataFrame:
    """Per country: latest counts against those `n` reports back, and the change."""
    if n < 1:
        raise ValueError("n must be at least 1")
    out = lookback(
        daily, ["Country_Region"],
        {n: {"Confirmed": "Confirmed_back", "Deaths": "Deaths_back", "Date": "Back_date"}},
        latest=("Confirmed", "Deaths"),
    )
    return out.select(
        "Country_Region", "Back_date", "Confirmed", "Deaths", "Confirmed_back", "Deaths_back",
        (F.col("Confirmed") - F.col("Confirmed_back")).alias("Change_cases"),
        (F.col("Deaths") - F.col("Deaths_back")).alias("Change_deaths"),
    )


def calendar_filled_country_series(daily: DataFrame) -> DataFrame:
    """Per country, every calendar day from first to last report, counts carried forward."""
    so_far = _by_country().rowsBetween(Window.unboundedPreceding, 0)
    # Each report stands for the days up to the one before the next report.
    reports = daily.filter(F.col("Date").isNotNull()).select(
        "Country_Region", F.col("Date").alias("First_day"),
        F.coalesce(F.date_sub(F.lead("Date").over(_by_country()), 1), F.col("Date")).alias("Last_day"),
        F.last("Confirmed", ignorenulls=True).over(so_far).alias("Confirmed"),
        F.last("Deaths", ignorenulls=True).over(so_far).alias("Deaths"),
    )
    filled = reports.withColumn("Date", F.explode(F.sequence("First_day", "Last_day"))).select(
        "Country_Region", "Date", (F.col("Date") == F.col("First_day")).alias("Reported"), "Confirmed", "Deaths",
    )
    return with_deltas(filled, ["Country_Region"])


def week_over_week_change(calendar: DataFrame) -> DataFrame:
    """Per country and day: new cases in the last 7 days against the 7 before, with a trend label."""
    w = _by_country()
    c7, c14 = F.lag("Confirmed", 7).over(w), F.lag("Confirmed", 14).over(w)
    d7, d14 = F.lag("Date", 7).over(w), F.lag("Date", 14).over(w)
    base = calendar.select("Country_Region", "Date", "Confirmed", c7.alias("c7"), c14.alias("c14"),
                           d7.alias("d7"), d14.alias("d14"))
    this_week = F.col("Confirmed") - F.col("c7")
    last_week = F.col("c7") - F.col("c14")
    return (
        base.filter(F.col("d14") == F.date_sub(F.col("Date"), 14))
        .select("Country_Region", "Date", this_week.alias("This_week"), last_week.alias("Last_week"))
        .withColumn("Change_pct", F.when(F.col("Last_week") > 0,
                                         F.lit(100.0) * (F.col("This_week") - F.col("Last_week")) / F.col("Last_week")))
        .withColumn("Trend", F.when(F.col("This_week") > F.col("Last_week"), "rising")
                    .when(F.col("This_week") < F.col("Last_week"), "falling").otherwise("flat"))
    )


def case_death_correlation(calendar: DataFrame, max_lag: int = 14) -> DataFrame:
    """Per country and lag 0..max_lag: Pearson correlation of new cases on day d with new deaths on day d+lag."""
    cases = calendar.filter(F.col("New_cases").isNotNull()).select(
        "Country_Region", "Date", F.col("New_cases").cast("double").alias("x")
    )
    deaths = calendar.filter(F.col("New_deaths").isNotNull()).select(
        "Country_Region",
        F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("Lag"),
        "Date", F.col("New_deaths").cast("double").alias("y"),
    ).withColumn("Date", F.date_sub(F.col("Date"), F.col("Lag")))
    pairs = cases.join(deaths, ["Country_Region", "Date"])
    stats = pairs.groupBy("Country_Region", "Lag").agg(
        F.count(F.lit(1)).alias("Pairs"), F.covar_pop("x", "y").alias("cxy"),
        F.stddev_pop("x").alias("sx"), F.stddev_pop("y").alias("sy"),
    ).withColumn("r", F.try_divide(F.col("cxy"), F.col("sx") * F.col("sy")))
    grid = calendar.select("Country_Region").distinct().select(
        "Country_Region", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("Lag")
    )
    out = grid.join(stats, ["Country_Region", "Lag"], "left").select(
        "Country_Region", F.col("Lag").cast("int").alias("Lag"),
        F.coalesce(F.col("Pairs"), F.lit(0)).cast("bigint").alias("Pairs"),
        F.when((F.col("Pairs") >= 3) & (F.col("sx") > 0) & (F.col("sy") > 0) & ~F.isnan("r"), F.col("r")).alias("Pearson"),
    )
    best = F.min(F.when(F.col("Pearson").isNotNull(), F.struct((-F.col("Pearson")).alias("np"), F.col("Lag").alias("l"))))
    return out.withColumn("Best_lag", best.over(Window.partitionBy("Country_Region"))["l"])


def monotone_cumulative_repair(daily: DataFrame) -> DataFrame:
    """Per country, the closest non-decreasing cumulative series (isotonic least squares)."""
    schema = ("Country_Region string, Date date, Confirmed bigint, Deaths bigint, "
              "Confirmed_fit double, Deaths_fit double, New_cases_fit double")
    return daily.select("Country_Region", "Date", "Confirmed", "Deaths").groupBy("Country_Region").applyInPandas(
        monotone_repair, schema
    )


def doubling_time_series(daily: DataFrame) -> DataFrame:
    """Per country and date with cases: days since the latest earlier date with at most half the cases."""
    schema = "Country_Region string, Date date, Confirmed bigint, Base_date date, Doubling_days int"
    return (
        daily.filter(F.col("Confirmed") > 0).select("Country_Region", "Date", "Confirmed")
        .groupBy("Country_Region").applyInPandas(doubling_base, schema)
    )


def daily_country_rank(daily: DataFrame, k: int = 10) -> DataFrame:
    """Per report date, the countries ranked in the top `k` by confirmed cases (ties kept), with shares."""
    by_date = Window.partitionBy("Date")
    ranked = daily.select(
        "Date", "Country_Region", "Confirmed", "New_cases",
        F.rank().over(by_date.orderBy(F.col("Confirmed").desc())).cast("int").alias("Rank"),
        F.sum("Confirmed").over(by_date).alias("_total"),
    )
    return ranked.filter(F.col("Rank") <= k).select(
        "Date", "Rank", "Country_Region", "Confirmed", "New_cases",
        F.try_divide(F.lit(100.0) * F.col("Confirmed"), F.col("_total").cast("double")).alias("Share_pct"),
    )


def province_share_of_country(cleaned: DataFrame, province_latest: DataFrame, latest: DataFrame) -> DataFrame:
    """Per place key with a province: its share of its country's latest confirmed cases and deaths."""
    labels = cleaned.groupBy("Combined_Key").agg(
        F.max_by(F.struct("Province_State", "Country_Region"), "Date").alias("l")
    ).select("Combined_Key", "l.Province_State", "l.Country_Region")
    countries = latest.select("Country_Region", F.col("Confirmed").alias("cc"), F.col("Deaths").alias("cd"))
    return (
        labels.filter(F.col("Province_State").isNotNull() & (F.col("Province_State") != ""))
        .join(province_latest.select("Combined_Key", "Confirmed", "Deaths"), "Combined_Key")
        .join(countries, "Country_Region", "left")
        .select(
            "Combined_Key", "Province_State", "Country_Region", "Confirmed", "Deaths",
            F.try_divide(F.lit(100.0) * F.col("Confirmed"), F.col("cc").cast("double")).alias("Confirmed_share_pct"),
            F.try_divide(F.lit(100.0) * F.col("Deaths"), F.col("cd").cast("double")).alias("Deaths_share_pct"),
        )
    )


def continent_country_rollup(latest: DataFrame) -> DataFrame:
    """Latest country figures with continent subtotals and a world total, in one ROLLUP aggregate."""
    g = latest.rollup("Continent", "Country_Region").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("Countries"),
        sum0("Confirmed").alias("Confirmed"), sum0("Deaths").alias("Deaths"),
        sum0("New_cases_last_week").alias("New_cases_last_week"), sum0("Population").alias("Population"),
    )
    level = F.when(F.col("_g") == 0, "country").when(F.col("_g") == 1, "continent").otherwise("world")
    return g.select(
        level.alias("Level"), "Continent", "Country_Region", "Countries", "Confirmed", "Deaths",
        "New_cases_last_week", "Population",
        per_scaled(F.col("Deaths"), F.col("Confirmed"), 100).alias("Deaths_per_100"),
    )


def approx_distinct_per_day(cleaned: DataFrame, column: str, alias: str, rsd: float = 0.01) -> DataFrame:
    """Per report date: an HyperLogLog++ estimate of the distinct values of `column`."""
    return cleaned.groupBy("Date").agg(F.approx_count_distinct(column, rsd).alias(alias))


def country_incidence_series(daily: DataFrame) -> DataFrame:
    """Per country and date: rates per 100,000 residents, case fatality and weekly new cases per capita."""
    week_ago = F.last("Confirmed").over(_by_country(_days()).rangeBetween(Window.unboundedPreceding, -7))
    week_new = F.col("Confirmed") - F.col("_week_ago")
    return daily.withColumn("_week_ago", week_ago).select(
        "Country_Region", "Date", "Population",
        per_scaled(F.col("Confirmed"), F.col("Population"), 100_000).alias("Incidence_rate"),
        per_scaled(F.col("Deaths"), F.col("Population"), 100_000).alias("Deaths_per_100k"),
        F.try_divide(F.lit(100.0) * F.col("Deaths"), F.col("Confirmed").cast("double")).alias("Case_fatality_pct"),
        week_new.alias("Week_new_cases"),
        per_scaled(week_new, F.col("Population"), 100_000).alias("Week_per_100k"),
    )


def epidemic_wave_periods(calendar: DataFrame, smooth_days: int = 7, threshold: float = 0.1) -> DataFrame:
    """Waves per country: maximal runs of days whose trailing-mean new cases stay at or above
    `threshold` times the country's highest trailing mean (and above zero).

    Each wave reports its start, peak and end dates, its peak trailing mean and the
    new cases reported inside it.  Built from windows over each country's calendar.
    """
    w = _by_country()
    smooth = calendar.withColumn(
        "Smoothed", F.avg("New_cases").over(w.rowsBetween(-(smooth_days - 1), 0))
    ).withColumn("_peak", F.max("Smoothed").over(Window.partitionBy("Country_Region")))
    inside = (F.col("Smoothed") > 0) & (F.col("Smoothed") >= F.lit(threshold) * F.col("_peak"))
    flagged = smooth.withColumn("_in", F.coalesce(inside, F.lit(False)))
    starts = flagged.withColumn(
        "_start", (F.col("_in") & ~F.coalesce(F.lag("_in").over(w), F.lit(False))).cast("int")
    ).withColumn("Wave", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        starts.filter("_in")
        .groupBy("Country_Region", "Wave")
        .agg(F.min("Date").alias("Start_date"), F.max("Date").alias("End_date"),
             F.max_by("Date", F.struct("Smoothed", -_days())).alias("Peak_date"),
             F.max("Smoothed").alias("Peak_7d_avg"),
             sum0("New_cases").alias("Wave_cases"))
        .select("Country_Region", F.col("Wave").cast("int"), "Start_date", "Peak_date", "End_date",
                "Peak_7d_avg", "Wave_cases")
    )



# Days from one case to those it infects, by this many days back, weighted by s^2 * exp(-0.6 * s).
GENERATION_DAYS = 14
GENERATION_DECAY = 0.6


def generation_weights(days: int = GENERATION_DAYS, decay: float = GENERATION_DECAY) -> list[float]:
    """The share of infections that follow a case after 1, 2, ... days; they sum to 1."""
    raw = [s * s * math.exp(-decay * s) for s in range(1, days + 1)]
    return [w / sum(raw) for w in raw]


def reproduction_number_series(calendar: DataFrame, days: int = 7) -> DataFrame:
    """Per country and calendar day: new cases of the last `days` days over those that earlier cases led to expect.

    Missing and negative daily cases count as none.  R is NULL where no earlier case could have infected anyone.
    All figures come from one window per country, whose rows are its calendar days.
    """
    weights = generation_weights()
    w = _by_country()
    cases = calendar.select(
        "Country_Region", "Date", F.greatest(F.coalesce("New_cases", F.lit(0)), F.lit(0)).cast("bigint").alias("cases")
    )
    expected = sum((F.lag("cases", s, 0).over(w) * F.lit(x) for s, x in enumerate(weights, 1)), F.lit(0.0))
    recent = w.rowsBetween(-(days - 1), 0)
    infecting = F.sum("cases").over(w.rowsBetween(-(days - 1) - len(weights), -1))
    return cases.withColumn("expected", expected).select(
        "Country_Region", "Date", F.sum("cases").over(recent).alias("Cases_7d"),
        F.when(infecting > 0, F.sum("cases").over(recent) / F.sum("expected").over(recent)).alias("R"),
    )
