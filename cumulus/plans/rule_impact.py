"""What each cleaning rule does to the published figures: the tables with that rule left out.

Leaving out a rule changes only the rows that it hits.  One pass over the raw table
therefore gives every row's place with all rules, and its place without each rule that
hits it.  The differences, summed by country and date, are those of a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.operators.cleaning import combined_key, recode
from cumulus.operators.joins import LOOKUP_MAX_ROWS, small_side
from cumulus.rules import DEFAULT_RULES, CleaningRules

PLACE = "struct<kept:boolean,country:string,province:string>"


def list_rules(rules: CleaningRules) -> list[tuple[str, str, str]]:
    """Every rule as (Kind, Rule_column, Value)."""
    return [
        *(("exclude", "Province_State", v) for v in rules.excluded_province_substrings),
        *(("exclude", "Country_Region", v) for v in rules.excluded_country_substrings),
        *(("recode", "Country_Region", v) for v in rules.country_recodes),
        *(("recode", "Province_State", v) for v in rules.province_recodes),
    ]


def _changes_per_row(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Rows of (rule, sign, place): rule NULL for the place with all rules; for each rule that hits the row,
    +1 for its place without the rule and -1 for the one with it."""
    listed = list_rules(rules)

    def number(kind: str, column: str) -> Column:
        entries = [x for i, r in enumerate(listed) if r[:2] == (kind, column) for x in (F.lit(r[2]), F.lit(i))]
        return F.element_at(F.create_map(*entries), F.col(column)) if entries else F.lit(None).cast("int")

    excluding = F.array_compact(F.array(F.lit(None).cast("int"), *[
        F.when(F.col(column).contains(value), i) for i, (kind, column, value) in enumerate(listed) if kind == "exclude"
    ]))
    place = lambda kept, country, province: F.struct(kept.alias("kept"), country.alias("country"), province.alias("province")).cast(PLACE)
    rows = raw.withColumns({
        "excluding": excluding,
        "country_rule": number("recode", "Country_Region"), "province_rule": number("recode", "Province_State"),
        "country": recode(F.col("Country_Region"), rules.country_recodes),
        "province": recode(F.col("Province_State"), rules.province_recodes),
    })
    country, province, n = F.col("country"), F.col("province"), F.size("excluding")
    full = place(n == 0, country, province)
    without = F.concat(
        F.transform("excluding", lambda i: F.struct(i.alias("rule"), place(n == 1, country, province).alias("place"))),
        F.array(F.struct(F.col("country_rule").alias("rule"), place(n == 0, F.col("Country_Region"), province).alias("place"))),
        F.array(F.struct(F.col("province_rule").alias("rule"), place(n == 0, country, F.col("Province_State")).alias("place"))),
    )
    without = F.filter(without, lambda w: w["rule"].isNotNull())
    entry = lambda rule, sign, at: F.struct(rule.cast("int").alias("rule"), F.lit(sign).alias("sign"), at.alias("place"))
    entries = F.concat(
        F.array(entry(F.lit(None), 1, full)), F.transform(without, lambda w: entry(w["rule"], 1, w["place"])),
        F.transform(without, lambda w: entry(w["rule"], -1, full)),
    )
    return rows.select("Date", "Confirmed", "Deaths", F.inline(entries)).select("Date", "Confirmed", "Deaths", "rule", "sign", "place.*")


def cleaning_rule_impact(raw: DataFrame, geo: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """One row per rule: raw rows it hits, and what changes in the cleaned rows and country days without it."""
    places = geo.filter(F.col("Lat").isNotNull() & F.col("Combined_Key").isNotNull()).groupBy("Combined_Key").agg(
        F.count(F.lit(1)).alias("places")
    )
    located = _changes_per_row(raw, rules).withColumn("Combined_Key", combined_key(F.col("province"), F.col("country"))).join(
        small_side(places, LOOKUP_MAX_ROWS, bounded_by=geo), "Combined_Key", "left"
    )
    times = F.when(F.col("kept"), F.coalesce("places", F.lit(0))).otherwise(0) * F.col("sign")
    sums = located.groupBy("rule", F.col("country").alias("Country_Region"), "Date").agg(
        F.sum(times).alias("rows"), F.sum(times * F.coalesce("Confirmed", F.lit(0))).alias("confirmed"),
        F.sum(times * F.coalesce("Deaths", F.lit(0))).alias("deaths"), F.count(F.when(F.col("sign") == 1, 1)).alias("hit"),
    )
    day = Window.partitionBy("Country_Region", "Date")
    before = F.coalesce(F.max(F.when(F.col("rule").isNull(), F.col("rows"))).over(day), F.lit(0))
    appears_or_vanishes = (F.col("before") > 0) != (F.col("before") + F.col("rows") > 0)
    changed = F.col("Country_Region").isNotNull() & ((F.col("confirmed") != 0) | (F.col("deaths") != 0) | appears_or_vanishes)
    impact = sums.withColumn("before", before).filter("rule IS NOT NULL").groupBy("rule").agg(
        F.sum("hit").alias("Rows_hit"), F.sum("rows").alias("Row_change"), F.count(F.when(changed, 1)).alias("Country_days_changed")
    )
    listed = raw.sparkSession.createDataFrame(
        [(i, *r) for i, r in enumerate(list_rules(rules))], "rule int, Kind string, Rule_column string, Value string"
    )
    return listed.join(impact, "rule", "left").fillna(0).select(
        "Kind", "Rule_column", "Value", "Rows_hit", "Row_change", "Country_days_changed"
    )
