"""License phrases against a plain search, and quoted license texts with changes."""

from __future__ import annotations

import random
import re

from cumulus.llm import license_scan
from texts import frame, odd_rows

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def slow_base(text):
    words = re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [
        (i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
        if words[i:i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases(spark):
    rng = random.Random(6)
    parts = ["MIT", "license", "License", "cc", "BY", "by", "apache", "gnu", "general", "public", "é", "x", ", ", "-", "\n"]
    rows = odd_rows()[3:] + [(100 + i, " ".join(rng.choices(parts, k=rng.randrange(30)))) for i in range(400)]
    got = {r.doc_id: r for r in license_scan.scan_licenses(frame(spark, rows)).collect()}
    for i, text in rows:
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == slow_base(text)
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_changed_quotes_are_found_and_others_not(spark):
    text = next(t for label, t in license_scan.TEMPLATES if label == "bsd")
    words = text.split()
    changed = " ".join([*words[:8], "also", *words[8:14], *words[15:]])
    rows = [(1, f"before it {changed} and after"), (2, " ".join(sorted(words))), (3, "permitted provided that it rains")]
    got = {r.doc_id: (r.labels, r.score) for r in license_scan.scan_licenses(frame(spark, rows)).collect()}
    assert got[1][0] == "bsd" and 0.6 <= got[1][1] < 1
    assert got[2] == ("", 0.0) and got[3] == ("", 0.0)


def test_passages_of_whole_licenses(spark):
    texts = dict(license_scan.license_texts())
    assert set(texts) == {"apache", "boost", "bsd", "gpl", "isc", "mit", "mpl", "unlicense", "zlib"}
    whole = {label: i for i, label in enumerate(texts)}
    later = {label: 100 + i for i, label in enumerate(("apache", "gpl", "bsd", "mpl"))}
    rows = [(i, f"before it {texts[label]} after it") for label, i in whole.items()]
    rows += [(i, " ".join(["some words", *texts[label].split()[120:170], "and more"])) for label, i in later.items()]
    mit = texts["mit"].split()
    rows += [(200, " ".join([*mit[60:85], "six words that are not there", *mit[85:110]])), (201, "in the case of the terms of use " * 9)]
    got = {r.doc_id: (r.labels.split(","), r.score) for r in license_scan.scan_licenses(frame(spark, rows)).collect()}
    for label, i in [*whole.items(), *later.items()]:
        assert label in got[i][0] and got[i][1] >= 0.6, (label, got[i])
    assert all(got[whole[x]][0] == [x] for x in ("mit", "boost", "isc", "zlib", "unlicense", "bsd"))
    assert "mit" in got[200][0] and got[201] == ([""], 0.0)


def test_empty_table(spark):
    assert license_scan.scan_licenses(frame(spark, [])).count() == 0
