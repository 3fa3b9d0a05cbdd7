"""Quality figures against plain Python, and verdicts on texts made for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cumulus.llm import quality
from texts import frame, odd_rows

WORD = r"[^\x20\x09-\x0D]+"


def slow_figures(text):
    text = text or ""
    words, lines = re.findall(WORD, text), text.split("\n")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            covered |= set(range(i, i + 8))
    dup = sum(1 for i, x in enumerate(lines) if re.search(WORD, x) and x in lines[:i])
    n = len(words)
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered), n < 20 or 100 * len(covered) > 30 * n


def test_figures(spark):
    rng = random.Random(7)
    rows = odd_rows() + [(100 + i, " ".join(rng.choices(["a", "b#", "c\n"], k=rng.randrange(60)))) for i in range(60)]
    got = quality.judge_quality(frame(spark, rows)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter((r.doc_id, *[r[n] for n in names]) for r in got) == Counter((i, *slow_figures(t)) for i, t in rows)
    assert not any(r.kept and r.base_failed for r in got)


def prose(rng, n=160):
    nouns = "river house garden letter window winter market morning bridge teacher story village music road light".split()
    listed = quality.COMMON_WORDS["en"]
    words = [rng.choice(listed) if rng.random() < 0.45 else rng.choice(nouns) + rng.choice(["", "s", "ly"]) for _ in range(n)]
    return ". ".join(" ".join(words[i:i + 12]).capitalize() for i in range(0, n, 12)) + "."


def test_sound_prose_stays_and_junk_goes(spark):
    rng = random.Random(8)
    good = [(i, prose(rng)) for i in range(60)]
    junk = [(1_000 + i, " ".join("".join(rng.choices("#$%&|<>*0123456789", k=6)) for _ in range(120))) for i in range(5)]
    kept = {r.doc_id for r in quality.drop_low_quality(frame(spark, good + junk)).collect()}
    assert kept == {i for i, _ in good}


def test_distance(spark):
    p, q = [0.5, 0.5, 0.0], [0.1, 0.4, 0.5]
    middle = [(a + b) / 2 for a, b in zip(p, q)]
    bits = lambda x: sum(a * math.log2(a / m) for a, m in zip(x, middle) if a)
    one = lambda a, b: spark.range(1).select(quality.jensen_shannon(F.array(*map(F.lit, a)), F.array(*map(F.lit, b)))).first()[0]
    assert one(p, q) == pytest.approx(math.sqrt((bits(p) + bits(q)) / 2))
    assert one(p, p) == 0 and one([1.0, 0.0], [0.0, 1.0]) == 1


def test_null_language_and_empty_table(spark):
    rows = [(i, prose(random.Random(i))) for i in range(20)]
    assert quality.judge_quality(frame(spark, rows, lang=None)).filter("kept").count() == 20
    assert quality.judge_quality(frame(spark, [])).count() == 0


def test_clean_text_of_any_language_stays(spark):
    """Texts are made up from letters of each script; ten documents are too few to tell."""
    rng = random.Random(11)
    letters = {"ko": (0xAC00, 900), "ar": (0x0627, 20), "hi": (0x0915, 36), "ru": (0x0430, 32), "pl": (0x61, 26)}
    docs, junk = frame(spark, [(i, prose(rng)) for i in range(40)]), []
    for k, (lang, (first, n)) in enumerate(letters.items()):
        vocabulary = ["".join(chr(first + rng.randrange(n)) for _ in range(rng.randrange(2, 8))) for _ in range(400)]
        texts = [" ".join(vocabulary[min(int(rng.paretovariate(0.6)) - 1, 399)] for _ in range(150)) + "." for _ in range(40)]
        docs = docs.union(frame(spark, [(1_000 * (k + 1) + i, t) for i, t in enumerate(texts)], lang))
        junk.append((90_000 + k, " ".join("".join(rng.choices("#$%&|<>*0123456789", k=6)) for _ in range(120)), lang))
        docs = docs.union(frame(spark, [junk[-1][:2]], lang))
    docs = docs.union(frame(spark, [(80_000, " ".join(chr(0x10D0 + rng.randrange(33)) * 3 + str(i) for i in range(150)))], "ka"))
    verdicts = {r.doc_id: r.kept for r in quality.judge_quality(docs).collect()}
    assert {i for i, kept in verdicts.items() if not kept} == {i for i, _, _ in junk}
