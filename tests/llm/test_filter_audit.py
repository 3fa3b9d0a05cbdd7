"""The filter audit against filters that are applied one after another."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from cumulus.llm import filter_audit
from texts import CLASHING, SCHEMA, odd_rows, sentence


def plain_audit(docs, labels):
    """Rows of the audit by their definition, from (doc_id, text, lang) and {doc_id: (quality, toxic)}."""
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(first.get(text or "", i), i)

    def fails(i, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < i,
        }

    parts = {}
    for i, text, lang in docs:
        parts.setdefault(lang or "", []).append((fails(i, text or ""), *labels.get(i, (None, None))))
    rows = Counter()
    for part, members in parts.items():
        steps, share = [], Counter()
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                out, left = [m for m in left if m[0][f]], [m for m in left if not m[0][f]]
                share[f] += len(out)
                steps.append(("".join(order), step, f, len(left), len(out), sum(m[0][f] for m in members) - len(out),
                              sum(m[0][f] and sum(m[0].values()) == 1 for m in members),
                              sum(m[1] == 1 for m in out), sum(m[2] == 1 for m in out)))
        rows.update((part, order, step, *rest, share[f]) for order, step, f, *rest in steps)
    return rows


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    docs = [(i, t, "en") for i, t in dict(odd_rows()).items()]
    for i in range(100, 260):
        text = sentence(rng, rng.choice([50, 199, 200, 250]), rng.choice([60, 5_000]))
        text = rng.choice([text, text, text.upper(), text + " #1", "The Same Text " * 80, "", None])
        docs.append((i, text, rng.choice(["en", "de", "", None])))
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i, _, _ in docs if rng.random() < 0.5}
    return docs, labels


def frames(spark, docs, labels):
    rows = [(i, t, lang, "made-up", 0, *["x"] * len(CLASHING)) for i, t, lang in docs]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(
        [(i, *v, "x") for i, v in labels.items()], "doc_id bigint, quality int, toxic int, part string"
    )


def audit(spark, docs, labels):
    return filter_audit.audit_filters(filter_audit.count_failures(*frames(spark, docs, labels)))


def test_equals_filters_one_after_another(spark, corpus):
    assert Counter(map(tuple, audit(spark, *corpus).collect())) == plain_audit(*corpus)


def test_repeated_rows_and_rows_without_id(spark):
    text = "one text " * 300
    docs = [(3, text, "en"), (3, text, "de"), (None, text, "en"), (7, text, "fr")]
    rows = filter_audit.count_failures(*frames(spark, docs, {})).collect()
    copies = Counter()
    for r in rows:
        copies[bool(r["failed"] & 16)] += r["n"]
    assert copies == {False: 1, True: 3}


def test_no_documents(spark):
    assert audit(spark, [], {}).collect() == []


def test_shares_of_a_part_sum_to_all_that_is_removed(spark, corpus):
    rows = [r for r in audit(spark, *corpus).collect() if r["filter_order"] == "ABCDE"]
    for part in {r["part"] for r in rows}:
        mine = [r for r in rows if r["part"] == part]
        assert sum(r["shapley"] for r in mine) == 120 * sum(r["removed"] for r in mine)
