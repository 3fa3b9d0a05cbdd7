"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint holds the k smallest hashes of a text's shingles.  The k smallest of
two fingerprints together are the fingerprint of both texts, so fingerprints of
parts can be merged.  Two fingerprints estimate how many shingles their texts share,
and each estimates how many distinct ones its text has.  Texts with fewer than k
shingles are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm.columns import let, words

SHINGLE_WORDS = 5
SIZE = 128
# Documents in one run when neighbours in id order are brought together, and the most runs.
RUN_ROWS = 2_000
MOST_RUNS = 1_000


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, size: int = SIZE) -> Column:
    """The sorted `size` smallest distinct shingle hashes; texts of fewer words have one shingle, empty ones none."""
    def shingles(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (shingle_words - 1), F.least(F.size(hashes), F.lit(1))))
        return F.transform(starts, lambda _, i: F.xxhash64(F.slice(hashes, i + 1, shingle_words)))

    hashes = F.transform(words(text), lambda w: F.xxhash64(w))
    return F.slice(F.sort_array(F.array_distinct(let(hashes, shingles))), 1, size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two texts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated shared part, from 0 to 1, of all distinct shingles of two texts; 1 for two empty ones."""
    shared = lambda m: F.size(F.array_intersect(F.array_intersect(m, a), b)) / F.size(m)
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(let(merge(a, b, size), shared))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles of a text."""
    # Hashes are spread evenly over 2**64 values from -2**63 on.
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share, from 0 to 1, of the first text's distinct shingles that the second has as well."""
    both = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(both / distinct_shingles(a, size), F.lit(1.0)))


def as_text(a: Column) -> Column:
    """A sketch as a string of 16 hex digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def _run_ends(docs: DataFrame) -> list[int]:
    """The largest doc_id of each run of about RUN_ROWS consecutive ids; at most MOST_RUNS numbers."""
    ids = docs.select("doc_id")
    runs = max(1, min(MOST_RUNS, ids.count() // RUN_ROWS))
    cuts = ids.approxQuantile("doc_id", [i / runs for i in range(1, runs + 1)], 0.1 / runs)
    dealt = ids.withColumn("run", _run(F.col("doc_id"), sorted({int(c) for c in cuts})))
    return sorted(r["last"] for r in dealt.groupBy("run").agg(F.max("doc_id").alias("last")).collect())


def _run(doc_id: Column, ends: list[int]) -> Column:
    """The number of the run that holds an id."""
    return F.size(F.filter(F.array(*map(F.lit, ends[:-1])), lambda end: end < doc_id)) if len(ends) > 1 else F.lit(0)


def with_next_document(docs: DataFrame, derived: dict[str, Column]) -> DataFrame:
    """Add `derived` columns and, as next_<name>, those and the text of the next document in descending doc_id order.

    The last document is followed by the first.  Ids are cut into runs; each run
    also receives the largest document of the run below it, so that every document
    meets its neighbour inside one run and each text is shuffled once.
    """
    ends = _run_ends(docs)
    run = _run(F.col("doc_id"), ends)
    # Copies for the run above, and of the largest document for the lowest run, where it comes last.
    lent = F.when(F.col("doc_id") == F.lit(max(ends, default=None)), 0).when(F.col("doc_id").isin(ends), run + 1)
    copies = F.array_compact(F.array(
        F.struct(run.alias("run"), F.lit(False).alias("lent")),
        F.when(lent.isNotNull(), F.struct(lent.alias("run"), F.lit(True).alias("lent"))),
    ))
    dealt = docs.select("doc_id", "text", F.inline(copies)).repartition("run").withColumns(derived)
    order = Window.partitionBy("run").orderBy("lent", F.desc("doc_id"), "text")
    following = {f"next_{c}": F.lead(c).over(order) for c in ("text", *derived)}
    return dealt.withColumns(following).filter("not lent").drop("run", "lent")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy, and compare them.

    The edited copy has the last third of the text replaced by as many characters
    from the start of the next document, in descending doc_id order.  Returns
    doc_id, n_chars, edited_sha256, both fingerprints, near_edited (the text and its
    edited copy) and near_next (the text and the next document's), from 0 to 1.
    Null texts count as empty, rows without doc_id are left out, and repeated rows
    follow each other.  Other columns of `docs` are ignored.
    """
    texts = docs.filter("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next_document(texts, {"sketch": sketch(F.col("text"))})
    n = F.length("text")
    cut = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    return pairs.withColumn("edited", edited).withColumn("edited_sketch", sketch(F.col("edited"))).select(
        "doc_id", n.cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )
