"""Bottom-k fingerprints against exact shingle sets, and edited copies against plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cumulus.llm import fingerprints
from texts import frame, odd_rows, sentence


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(1, len(words))))}


def test_edited_copies(spark):
    rows = [r for i, r in enumerate(odd_rows()) if i != 2]
    got = {r.doc_id: r for r in fingerprints.fingerprint_documents(frame(spark, rows)).collect()}
    order = sorted(rows, key=lambda r: -r[0])
    assert len(got) == len(rows)
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        cut = len(text) // 3
        edited = text[:len(text) - cut] + following[:cut]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i].near_next <= 1
        if edited == text:
            assert got[i].fingerprint == got[i].edited_fingerprint and got[i].near_edited == 1
    assert got[5].fingerprint == got[9].fingerprint


def test_next_document_across_runs(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RUN_ROWS", 7)
    rows = [(i * i, f"text {i}") for i in range(100)]
    docs = frame(spark, rows).select("doc_id", "text")
    got = {r.doc_id: r.next_text for r in fingerprints.with_next_document(docs, {}).collect()}
    assert got == {i * i: f"text {(i - 1) % 100}" for i in range(100)}


def test_likeness_estimates(spark):
    rng = random.Random(3)
    words = sentence(rng, 3_000, 5_000).split()
    a, b, c = " ".join(words[:2_000]), " ".join(words[1_000:]), " ".join(words[:1_000])
    sketches = spark.createDataFrame([(a, b, c)], "a string, b string, c string").select(
        *[fingerprints.sketch(F.col(x), size=1_024).alias(x) for x in "abc"])
    got = sketches.select(
        fingerprints.resemblance(F.col("a"), F.col("b"), 1_024), fingerprints.containment(F.col("c"), F.col("a"), 1_024),
        fingerprints.distinct_shingles(F.col("a"), 1_024), fingerprints.merge(F.col("a"), F.col("b"), 1_024) ==
        fingerprints.merge(F.col("b"), F.col("a"), 1_024)).first()
    assert got[0] == pytest.approx(len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)), abs=0.06)
    assert got[1] == pytest.approx(1, abs=0.1)
    assert got[2] == pytest.approx(len(shingles(a)), rel=0.12)
    assert got[3]


def test_short_texts_are_compared_exactly(spark):
    a, b = "a b c d e f g h", "a b c d e f x y"
    likeness = spark.createDataFrame([(a, b)], "a string, b string").select(
        fingerprints.resemblance(fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("b")))).first()[0]
    assert likeness == len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))


def test_small_tables(spark):
    assert fingerprints.fingerprint_documents(frame(spark, [])).count() == 0
    assert fingerprints.fingerprint_documents(frame(spark, [(None, "x"), (7, "a b c")])).select("doc_id", "near_next").first() == (7, 1.0)
