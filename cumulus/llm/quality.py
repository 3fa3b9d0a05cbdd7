"""Quality rules: repetition, and divergence from how a language is normally written.

A document is described by two histograms: characters by class, and words by
whether they are one of the commonest words of its language, or of another one.  The
references are the mean histograms of all documents of a language that pass the
repetition rules, for every language of the corpus.  A document whose histograms
lie too far from its language's, by the Jensen-Shannon distance, is rejected.
Documents too short to tell, or in a language with too few documents, are kept.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm.columns import let, total, words
from cumulus.llm.storage import stored

# Frequent function words of some languages; those of all others are counted in the corpus.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "was", "by"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "dans"),
    "de": ("der", "die", "und", "von", "zu", "das", "mit", "sich", "den", "ist", "nicht", "ein"),
    "es": ("el", "los", "del", "las", "por", "con", "para", "se", "su", "una", "lo", "como"),
}
SYMBOLS = r"[#*$%&|<>]"
# Character classes in the order of the histogram; whatever none of them holds comes last.
# Scripts without capitals have letters of class Lo, and many of them vowel signs of class M.
CHARACTER_CLASSES = (r"\p{Ll}", r"\p{Lu}", r"[\p{Lo}\p{M}]", r"\p{N}", r"\s", r"[.,;:!?'\"()-]", SYMBOLS)
LISTED_WORDS = 12
WINDOW_WORDS = 8


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds of the rules."""

    min_words: int = 20
    max_repeat_percent: int = 30
    # Distances from the language, from 0 to 1, beyond which a document is rejected: of its
    # characters alone, and the mean of characters and words.
    max_character_distance: float = 0.3
    max_mean_distance: float = 0.19
    # Documents with fewer words are not held against these distances.
    min_words_characters: int = 50
    min_words_mean: int = 100
    # Languages with fewer sound documents have no reference, and words in fewer documents are not common.
    min_documents: int = 10


def repeated_word_count(words_: Column, window: int = WINDOW_WORDS) -> Column:
    """Words inside windows of `window` words that occur at least twice in the text."""
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - at, F.lit(window))))
        return total(steps, F.lit(0))

    def repeats(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
        twice = let(placed, lambda p: F.filter(p, lambda x, i: F.coalesce(
            (F.get(p, i + 1)["k"] == x["k"]) | ((i > 0) & (F.get(p, F.greatest(i - 1, F.lit(0)))["k"] == x["k"])),
            (i > 0) & (F.get(p, F.greatest(i - 1, F.lit(0)))["k"] == x["k"]),
        )))
        return let(F.sort_array(F.transform(twice, lambda x: x["i"])), covered)

    def counted(hashes: Column) -> Column:
        first = F.slice(hashes, 1, F.greatest(F.size(hashes) - (window - 1), F.lit(0)))
        keys = F.transform(first, lambda _, i: F.xxhash64(F.slice(hashes, i + 1, window)))
        return let(keys, lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), F.lit(0)).otherwise(repeats(k)))

    return let(F.transform(words_, lambda w: F.xxhash64(w)), counted)


def _pattern_count(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"(?:{pattern})+", ""))


def _character_histogram(text: Column) -> Column:
    counts = [_pattern_count(text, c) for c in CHARACTER_CLASSES]
    return let(F.array(*counts), lambda c: F.concat(c, F.array(F.length(text) - total(c, F.lit(0)))))


def common_words(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> dict[str, list[str]]:
    """The commonest words of each language: those of COMMON_WORDS, else the words that most of its documents use."""
    other = docs.filter(F.col("lang").isNotNull() & ~F.col("lang").isin(list(COMMON_WORDS)))
    used = other.select("lang", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
    counts = used.groupBy("lang", "word").agg(F.count("*").alias("n")).filter(F.col("n") >= limits.min_documents)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    out = {lang: list(listed) for lang, listed in COMMON_WORDS.items()}
    for row in counts.withColumn("place", place).filter(F.col("place") <= LISTED_WORDS).collect():  # a few words a language
        out.setdefault(row["lang"], []).append(row["word"])
    return out


def _listed_counts(words_: Column, listed: dict[str, list[str]]) -> Column:
    """How often each word that is common in some language occurs, as a map without zeros."""
    every = sorted({w for ws in listed.values() for w in ws})
    return let(F.filter(words_, lambda w: w.isin(every)), lambda c: F.map_from_entries(
        F.transform(F.array_distinct(c), lambda w: F.struct(w, F.size(c) - F.size(F.array_remove(c, w))))
    ))


def _word_histogram(listed: Column) -> Column:
    """Words that are not common anywhere, words common in other languages only, and each of the `listed` words."""
    def histogram(own: Column) -> Column:
        known = total(F.map_values("common"), F.lit(0))
        return F.concat(F.array(F.col("n_words").cast("int") - known, known - total(own, F.lit(0))), own)

    return let(F.transform(listed, lambda w: F.coalesce(F.try_element_at("common", w), F.lit(0))), histogram)


def text_measures(docs: DataFrame, listed: dict[str, list[str]], limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The figures of each document that the rules use, with its characters by class and its `listed` words."""
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", words(F.col("text"))).select(
            "doc_id", "lang", F.size("words").cast("bigint").alias("n_words"),
            F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
            F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
            repeated_word_count(F.col("words")).cast("bigint").alias("n_repeat_words"),
            _character_histogram(F.col("text")).alias("characters"), _listed_counts(F.col("words"), listed).alias("common"),
        )
        .withColumn("base_failed", (F.col("n_words") < limits.min_words)
                    | (100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")))
    )


def _shares(counts: Column) -> Column:
    return let(counts, lambda c: F.transform(c, lambda x: x / F.greatest(total(c, F.lit(0)), F.lit(1))))


def jensen_shannon(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance, from 0 to 1, of two arrays of shares."""
    part = lambda a, m: F.when(a > 0, a * F.log2(a / m)).otherwise(F.lit(0.0))
    terms = F.zip_with(p, q, lambda a, b: part(a, (a + b) / 2) + part(b, (a + b) / 2))
    return F.sqrt(F.greatest(total(terms, F.lit(0.0)) / 2, F.lit(0.0)))


def language_references(
    measures: DataFrame, listed: dict[str, list[str]], limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """One row per language with its common words and the mean shares of both histograms over all sound documents.

    Every document counts the same, so a few very long ones don't set the norm.
    """
    by_language = F.create_map(*[x for lang, ws in listed.items() for x in (F.lit(lang), F.array(*map(F.lit, ws)))])
    own = F.coalesce(F.try_element_at(by_language, F.col("lang")), F.array().cast("array<string>"))
    sizes = {"characters": len(CHARACTER_CLASSES) + 1, "common": LISTED_WORDS + 2}
    means = lambda c: F.array_compact(F.array(*[F.avg(F.get(c, F.lit(i))) for i in range(sizes[c])])).alias(c)
    return (
        measures.filter(F.col("lang").isNotNull() & ~F.col("base_failed")).withColumn("listed", own)
        .select("lang", "listed", _shares(F.col("characters")).alias("characters"), _shares(_word_histogram(F.col("listed"))).alias("common"))
        .groupBy("lang").agg(F.first("listed").alias("listed"), means("characters"), means("common"), F.count("*").alias("n"))
        .filter(F.col("n") >= limits.min_documents).drop("n")
    )


def _distance(histogram: Callable[[Column], Column], column: str) -> Column:
    """The distance to the document's language, to the nearest one if it is null; 0 without a reference."""
    candidates = F.filter("references", lambda r: F.col("lang").isNull() | (r["lang"] == F.col("lang")))
    distances = F.transform(candidates, lambda r: jensen_shannon(_shares(histogram(r)), r[column]))
    return F.coalesce(F.array_min(distances), F.lit(0.0))


def judge_quality(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """One row per document with its figures, base_failed and kept.

    A null text counts as empty and fails.  A document of a null language is held
    against the nearest reference.  Columns other than doc_id, text and lang are ignored.
    """
    listed = common_words(docs, limits)
    measures = stored(text_measures(docs, listed, limits), "quality")
    # A single row that holds a few numbers for each language.
    references = language_references(measures, listed, limits).agg(
        F.collect_list(F.struct("lang", "listed", "characters", "common")).alias("references")
    )
    n, characters, common = F.col("n_words"), F.col("character_distance"), F.col("word_distance")
    far = ((n >= limits.min_words_characters) & (characters > limits.max_character_distance)) | (
        (n >= limits.min_words_mean) & ((characters + common) / 2 > limits.max_mean_distance)
    )
    return measures.crossJoin(F.broadcast(references)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        _distance(lambda r: F.col("characters"), "characters").alias("character_distance"),
        _distance(lambda r: _word_histogram(r["listed"]), "common").alias("word_distance"),
    ).select("*", (~F.col("base_failed") & ~far).alias("kept"))


def drop_low_quality(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The documents that the rules keep; rows that share a doc_id with a rejected one go with it."""
    rejected = judge_quality(docs, limits).filter("not kept").select("doc_id").distinct()
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["doc_id"]), "left_anti")
