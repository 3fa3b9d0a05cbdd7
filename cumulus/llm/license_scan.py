"""License scan by diagonal voting.

Every run of `GRAM_WORDS` words of a document is hashed and joined to the places
where license texts have the same run.  A match at word p of the document and
word q of a template lies on diagonal p - q; a copied passage puts all its matches
on one diagonal, and an inserted or left-out word moves the rest to a neighbouring
one.  Matches are counted by diagonal, and neighbouring diagonals are merged.  A short
notice is reported when enough of its runs are found, a passage of a whole license
text when its matches are many and dense, however small its share of the license.
"""

from __future__ import annotations

import re
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm.storage import stored

# Phrases that name a license wherever their words stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Customary notices, by label; whole license texts are in the folder `licenses`.
TEMPLATES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
               "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution International License"),
    ("cc-by", "Licensed under CC BY-NC 4.0"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("mit", "Released under the MIT License"),
)
GRAM_WORDS = 3
# Diagonals at most this far apart belong to one span.
DRIFT = 3
# Share of a template's runs that a span must hold.
MIN_SHARE = 0.6
# A passage of a license text has at least so many of its runs, and so large a share of the passage's own runs is found.
MIN_RUNS = 8
MIN_DENSITY = 0.6
# Matches further apart, in words, belong to different passages.
GAP = 10

NOT_WORD = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FIELDS = "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels array<string>"


def license_words(text: str | None) -> list[bytes]:
    """The words of a text with A-Z lower-cased: runs of a-z, 0-9 and characters beyond ASCII."""
    return NOT_WORD.sub(b" ", (text or "").encode("utf-8", "replace").lower()).split()


def gram_hashes(words: list[bytes], size: int = GRAM_WORDS) -> np.ndarray:
    """A 64-bit hash of every run of `size` words."""
    n = len(words) - size + 1
    if n < 1:
        return np.zeros(0, dtype=np.int64)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)))
    starts = np.concatenate(([0], ends[:-1]))
    letters = np.frombuffer(b"".join(words), dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    place = np.arange(len(letters)) - np.repeat(starts, ends - starts)
    odd = np.uint64(0x9E3779B97F4A7C15)
    powers = np.cumprod(np.full(int(place.max()) + 1, odd))
    word = np.add.reduceat(letters * powers[place], starts)
    word ^= word >> np.uint64(29)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(0xBF58476D1CE4E5B9) + word[i:i + n]
        total ^= total >> np.uint64(32)
    return total.view(np.int64)


def phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    """Where the phrases stand: (first word, label), by phrase."""
    joined, out = b" " + b" ".join(words) + b" ", []
    for phrase, label in PHRASES.items():
        sought = b" " + phrase.encode() + b" "
        at, seen, before = joined.find(sought), 0, 0
        while at >= 0:
            before += joined.count(b" ", seen, at)
            out.append((before, label))
            seen, at = at, joined.find(sought, at + 1)
    return out


def _named(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        words = license_words(text)
        places = phrase_places(words)
        starts = [p for p, _ in places]
        rows.append((len(words), len(places), min(starts, default=None), max(starts, default=None), sorted({x for _, x in places})))
    return pd.DataFrame(rows, columns=["n_words", "n_base", "first_word", "last_word", "base_labels"]).astype(
        {"first_word": "Int64", "last_word": "Int64"}
    )


def _grams(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: gram_hashes(license_words(t)))


def license_texts() -> list[tuple[str, str]]:
    """Whole license texts as (label, text); the label is the first part of the file name."""
    found = [f for f in files("cumulus.llm").joinpath("licenses").iterdir() if f.name.endswith(".txt")]
    return [(f.name.removesuffix(".txt").split("-")[0], f.read_text("utf-8")) for f in sorted(found, key=lambda f: f.name)]


def _template_grams(docs: DataFrame) -> DataFrame:
    templates = [(False, *t) for t in TEMPLATES] + [(True, *t) for t in license_texts()]
    rows = [
        (int(h), template, place, label, len(hashes), whole)
        for template, (whole, label, text) in enumerate(templates)
        for hashes in [gram_hashes(license_words(text))]
        for place, h in enumerate(hashes)
    ]
    return docs.sparkSession.createDataFrame(rows, "gram bigint, template int, place int, label string, n_grams int, whole boolean")


def _notices(hits: DataFrame, min_share: float) -> DataFrame:
    """Spans that hold at least `min_share` of a notice's runs, which is their score."""
    key = ["doc_id", "template", "label", "n_grams"]
    diagonals = hits.groupBy(*key, "diagonal").agg(
        F.min("at").alias("first_word"), F.max("at").alias("last_word"), F.collect_set("place").alias("places")
    )
    by_diagonal = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > DRIFT, F.lit(True))
    spans = (
        diagonals.withColumn("new", apart.cast("int")).withColumn("span", F.sum("new").over(by_diagonal))
        .groupBy(*key, "span").agg(
            F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"),
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"),
        )
    )
    return spans.withColumn("score", F.col("found") / F.col("n_grams")).filter(F.col("score") >= min_share)


def _passages(hits: DataFrame) -> DataFrame:
    """Passages of whole license texts; the score is the share of their runs that the license has.

    Licenses share sentences: a passage that lies in a longer one of another license is left out.
    """
    key = ["doc_id", "template", "label"]
    along = Window.partitionBy("doc_id", "template", "diagonal").orderBy("at")
    parts = (
        hits.withColumn("new", F.coalesce(F.col("at") - F.lag("at").over(along) > GAP, F.lit(True)).cast("int"))
        .withColumn("part", F.sum("new").over(along)).groupBy(*key, "diagonal", "part")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.size(F.collect_set("at")).alias("found"))
        .filter(F.col("found") > 1)  # single runs are chance matches of common words
    )
    across = Window.partitionBy("doc_id", "template").orderBy("first", "diagonal")
    apart = (F.abs(F.col("diagonal") - F.lag("diagonal").over(across)) > DRIFT) | (F.col("first") - F.lag("last").over(across) > GAP)
    spans = (
        parts.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("span", F.sum("new").over(across))
        .groupBy(*key, "span").agg(F.min("first").alias("first_word"), F.max("last").alias("last_word"), F.sum("found").alias("found"))
        .withColumn("score", F.least(F.lit(1.0), F.col("found") / (F.col("last_word") - F.col("first_word") + 1)))
        .filter((F.col("found") >= MIN_RUNS) & (F.col("score") >= MIN_DENSITY))
    )

    def longer(s: Column, o: Column) -> Column:
        shared = F.least(s["last_word"], o["last_word"]) - F.greatest(s["first_word"], o["first_word"]) + 1
        return (o["label"] != s["label"]) & (o["found"] > s["found"]) & (2 * shared > s["last_word"] - s["first_word"] + 1)

    all_spans = F.collect_list(F.struct("label", "first_word", "last_word", "score", "found"))
    return spans.groupBy("doc_id").agg(all_spans.alias("spans")).select(
        "doc_id", F.inline(F.filter("spans", lambda s: ~F.exists("spans", lambda o: longer(s, o))))
    )


def license_spans(docs: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Verified spans: doc_id, label, first_word, last_word (starts of its first and last run), score."""
    # The templates are some thousand runs, whatever the size of the corpus.
    hits = stored(docs.select("doc_id", F.posexplode(F.pandas_udf(_grams, "array<bigint>")("text")).alias("at", "gram")).join(
        F.broadcast(_template_grams(docs)), "gram"
    ).drop("gram").withColumn("diagonal", F.col("at") - F.col("place")), "license-runs")
    columns = ["doc_id", "label", "first_word", "last_word", "score"]
    return _notices(hits.filter("not whole"), min_share).select(columns).union(_passages(hits.filter("whole")).select(columns))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: its words, places of license phrases, labels and score.

    Labels are those of the phrases, and with them those of verified spans of license
    texts.  The score is 1 for a phrase, else the best span's, else 0.  A null text
    counts as empty.  Rows that share a doc_id share the spans of all of them.
    Other columns of `docs` are ignored.
    """
    spans = license_spans(docs).groupBy(F.col("doc_id").alias("span_doc")).agg(
        F.collect_set("label").alias("span_labels"), F.max("score").alias("span_score")
    )
    named = docs.select("doc_id", F.pandas_udf(_named, FIELDS)("text").alias("named")).select("doc_id", "named.*")
    labels = F.array_sort(F.array_union("base_labels", F.coalesce("span_labels", F.array().cast("array<string>"))))
    return named.join(spans, F.col("doc_id").eqNullSafe(F.col("span_doc")), "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("span_score", F.lit(0.0))).alias("score"),
    )
