"""Forecasts of confirmed cases per country, with ranges measured on past forecasts.

Daily cases start at the mean of the last seven days and grow at the rate of the last
two weeks, which fades by a damping factor each day; a factor of 0 repeats the last
week.  The model is applied to every past week whose outcome is known.  Each country
takes the factor that did best there, and the errors made with it give the range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HORIZON = 14
DAMPING = (0.0, 0.5, 0.7, 0.8, 0.9, 0.95)
RANGE = (0.1, 0.9)
# With fewer past forecasts than this, a country's range is that of all countries.
MIN_TRIALS = 10
# A daily growth rate beyond this, up or down, is taken for noise of small numbers.
MOST_GROWTH = 0.1


def _origins(calendar: DataFrame, horizon: int) -> DataFrame:
    """Every seventh day back from each country's last: its level, growth, and the rise over the days after it."""
    by_day = Window.partitionBy("Country_Region").orderBy("Date")
    cases = F.greatest(F.coalesce("New_cases", F.lit(0)), F.lit(0))
    week = lambda back: F.coalesce(F.sum(cases).over(by_day.rowsBetween(-back - 6, -back)), F.lit(0))
    growth = F.log((week(0) + 1) / (week(7) + 1)) / 7
    age = F.datediff(F.max("Date").over(Window.partitionBy("Country_Region")), "Date")
    after = F.collect_list("Confirmed").over(by_day.rowsBetween(1, horizon))
    return calendar.select(
        "Country_Region", "Date", "Confirmed", (week(0) / 7).alias("level"),
        F.greatest(F.least(growth, F.lit(MOST_GROWTH)), F.lit(-MOST_GROWTH)).alias("growth"), age.alias("age"), after.alias("after"),
    ).filter("age % 7 = 0")


def _risen(horizon: int, damping: tuple[float, ...]) -> Column:
    """For each factor, the cases expected within 1, 2, ... days of the origin."""
    # What the growth rate of the origin adds up to after each day.
    faded = [[sum(f**k for k in range(1, day + 1)) for day in range(1, horizon + 1)] for f in damping]
    factors = F.array(*[F.struct(F.lit(f).alias("damping"), F.array(*map(F.lit, days)).alias("faded")) for f, days in zip(damping, faded)])
    cases = lambda sums, days: F.concat(sums, F.array(F.element_at(sums, -1) + F.col("level") * F.exp(F.col("growth") * days)))
    return F.transform(factors, lambda f: F.struct(
        f["damping"].alias("damping"),
        F.slice(F.aggregate(f["faded"], F.array(F.lit(0.0)), cases), 2, horizon).alias("risen"),
    ))


def forecast_country_cases(calendar: DataFrame, horizon: int = HORIZON, damping: tuple[float, ...] = DAMPING,
                           bounds: tuple[float, float] = RANGE) -> DataFrame:
    """Per country and day after its last: expected confirmed cases, and a range that held the given part of past outcomes.

    `calendar` is the calendar-filled series; it is read twice, so pass a stored table.
    """
    tried = _origins(calendar, horizon).select("*", F.inline(_risen(horizon, damping)))
    past = tried.filter(F.size("after") == horizon).select(
        "Country_Region", "damping", F.posexplode(F.arrays_zip("risen", "after")).alias("day", "x"), "Confirmed",
    )
    # How far off a forecast is, as the logarithm of the ratio of true to expected new cases.
    true_rise = F.greatest(F.col("x.after") - F.col("Confirmed"), F.lit(0))
    errors = past.select("Country_Region", "damping", "day", F.log((true_rise + 1) / (F.col("x.risen") + 1)).alias("error"))

    scores = errors.groupBy("Country_Region", "damping").agg(F.avg(F.abs("error")).alias("score"))
    chosen = scores.groupBy("Country_Region").agg(F.min_by("damping", F.struct("score", "damping")).alias("damping"))
    spread = F.percentile("error", F.array(*map(F.lit, bounds))).alias("spread")
    made = errors.join(chosen, ["Country_Region", "damping"])
    own = made.groupBy("Country_Region", "day").agg(spread, F.count(F.lit(1)).alias("Trials"))
    common = made.groupBy("day").agg(spread).withColumnRenamed("spread", "common")

    now = tried.filter("age = 0").join(chosen.withColumnRenamed("damping", "best"), "Country_Region", "left").filter(
        F.col("damping") == F.coalesce("best", F.lit(damping[0]))
    )
    days = now.select("Country_Region", "Date", "Confirmed", F.col("damping").alias("Damping"), F.posexplode("risen").alias("day", "rise"))
    ranged = days.join(own, ["Country_Region", "day"], "left").join(F.broadcast(common), "day", "left").withColumn(
        "spread", F.when(F.col("Trials") >= MIN_TRIALS, F.col("spread")).otherwise(F.coalesce("common", F.array(F.lit(0.0), F.lit(0.0))))
    )
    bound = lambda i: F.greatest((F.col("rise") + 1) * F.exp(F.get("spread", F.lit(i))) - 1, F.lit(0.0))
    at = lambda rise: (F.col("Confirmed") + F.round(rise)).cast("bigint")
    return ranged.select(
        "Country_Region", F.date_add("Date", F.col("day") + 1).alias("Date"), (F.col("day") + 1).alias("Days_ahead"),
        at(F.col("rise")).alias("Confirmed"), at(F.least(bound(0), F.col("rise"))).alias("Low"),
        at(F.greatest(bound(1), F.col("rise"))).alias("High"), "Damping",
        F.coalesce("Trials", F.lit(0)).cast("bigint").alias("Trials"),
    )
