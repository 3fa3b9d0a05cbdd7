"""Label cleaning: exclusions, whole-value recodes and the place key."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.rules import DEFAULT_RULES, CleaningRules


def contains_any(c: Column, substrings: tuple[str, ...]) -> Column:
    """True when the label contains one of the substrings; a NULL label matches nothing."""
    if not substrings:
        return F.lit(False)
    pattern = "|".join(re.escape(s) for s in substrings)
    return F.coalesce(c.rlike(pattern), F.lit(False))


def is_excluded(province: Column, country: Column, rules: CleaningRules = DEFAULT_RULES) -> Column:
    return contains_any(province, rules.excluded_province_substrings) | contains_any(
        country, rules.excluded_country_substrings
    )


def recode(c: Column, mapping: dict) -> Column:
    """Replace whole values found in `mapping` (a value of None gives NULL).

    A map lookup keeps the label referenced twice instead of once per rule.
    """
    if not mapping:
        return c
    entries = []
    for old, new in mapping.items():
        entries += [F.lit(old), F.struct(F.lit(new).cast("string").alias("v"))]
    hit = F.element_at(F.create_map(*entries), c)
    return F.coalesce(hit, F.struct(c.alias("v")))["v"]


def combined_key(province: Column, country: Column) -> Column:
    """'Province, Country', or the country alone when the province is NULL or ''."""
    return F.when(F.coalesce(province, F.lit("")) == "", country).otherwise(
        F.concat(province, F.lit(", "), country)
    )


def exclude_ships(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    return df.filter(~is_excluded(F.col("Province_State"), F.col("Country_Region"), rules))


def excluded_rows(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    return df.filter(is_excluded(F.col("Province_State"), F.col("Country_Region"), rules))


def recode_labels(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Apply the country and province recodes and add Combined_Key."""
    return df.withColumns({
        "Country_Region": recode(F.col("Country_Region"), rules.country_recodes),
        "Province_State": recode(F.col("Province_State"), rules.province_recodes),
    }).withColumn("Combined_Key", combined_key(F.col("Province_State"), F.col("Country_Region")))
