"""Suggested place matches against all comparisons, and the impact of rules against full rebuilds."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cumulus import jobs
from cumulus.operators.text_match import nearest_texts, plain_form
from cumulus.plans import dashboard as dash
from cumulus.plans import rule_impact
from cumulus.rules import DEFAULT_RULES


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_plain_form(spark):
    texts = ["  Île-de-France ,\t FRANCE ", "Réunion", "İzmir", "", None]
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in table.select(plain_form(F.col("t"))).collect()] == ["ile-de-france , france", "reunion", "izmir", "", None]


def test_nearest_texts_equal_all_comparisons(spark):
    rng = random.Random(8)
    word = lambda n: "".join(rng.choices("abcdeéñ ", k=n)).strip()
    known = {word(rng.randrange(1, 25)) for _ in range(150)} | {"a", "", "東京都", "東京"}
    texts = {word(rng.randrange(1, 25)) for _ in range(100)} | {"", "z", "京都", "qqqqqqqqqqqqqqqqqqqqqqqqqqqqqqqqqqqq"}
    for k in rng.sample(sorted(known), 60):  # a few edits away from a candidate
        for _ in range(rng.randrange(6)):
            at = rng.randrange(len(k) + 1)
            k = k[:at] + rng.choice(["", "x", "ab"]) + k[at + rng.randrange(2):]
        texts.add(k)
    left = spark.createDataFrame([(t, t) for t in texts], "text string, plain string")
    right = spark.createDataFrame([(k, k) for k in known], "key string, form string")
    found = {r["text"]: (r["distance"], r["key"]) for r in nearest_texts(left, right).collect()}
    assert found == {t: min((edits(t, k), k) for k in known) for t in texts}
    assert nearest_texts(left, right.limit(0)).collect() == []


def test_suggestions_for_a_feed(spark, odd):
    d = jobs.Dashboard.load(spark, odd)
    found = jobs.suggest_place_matches(spark, odd).collect()
    keys = [r[0] for r in jobs.unlocated_report_keys(spark, odd).filter("Combined_Key IS NOT NULL").select("Combined_Key").collect()]
    located = {r[0] for r in d.geo().filter("Lat IS NOT NULL").select("Combined_Key").collect()}
    assert sorted(r.Combined_Key for r in found) == sorted(keys)
    assert all(r.Suggested_key in located and r.Distance >= 0 for r in found)


def without(kind: str, column: str, value: str):
    """The default rules less one."""
    name = ("excluded_" if kind == "exclude" else "") + ("province" if column == "Province_State" else "country")
    name += "_substrings" if kind == "exclude" else "_recodes"
    old = getattr(DEFAULT_RULES, name)
    return replace(DEFAULT_RULES, **{name: {k: v for k, v in old.items() if k != value} if isinstance(old, dict)
                                     else tuple(v for v in old if v != value)})


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rule_impact_equals_rebuilds(spark, folder, request):
    d = jobs.Dashboard.load(spark, request.getfixturevalue(folder))
    raw, geo = d.raw().cache(), d.geo().cache()

    def rebuilt(rules):
        cleaned = dash.clean_reports(raw, geo, rules)
        counts = cleaned.groupBy("Country_Region", "Date").agg(F.sum("Confirmed"), F.sum("Deaths"), F.count(F.lit(1))).collect()
        return sum(r[4] for r in counts), {(r[0], r[1]): (r[2] or 0, r[3] or 0) for r in counts}

    n_rows, days = rebuilt(DEFAULT_RULES)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in rule_impact.cleaning_rule_impact(raw, geo).collect()}
    assert len(found) == 26
    for (kind, column, value), got in found.items():
        hit = F.col(column).contains(value) if kind == "exclude" else F.col(column) == value
        rows, other = rebuilt(without(kind, column, value))
        changed = sum(days.get(k) != other.get(k) for k in days.keys() | other.keys())
        assert got == (raw.filter(hit).count(), rows - n_rows, changed), (kind, column, value)


def test_own_rules(spark, sf001):
    own = replace(DEFAULT_RULES, country_recodes={"UK": "United Kingdom"}, excluded_country_substrings=())
    kinds = [tuple(r)[:3] for r in jobs.cleaning_rule_impact(spark, sf001, own).collect()]
    assert len(kinds) == 3 + 1 + 13 and ("recode", "Country_Region", "UK") in kinds
