"""Ready-to-run jobs over a folder of corpus tables, mostly with one row per document or page.

Each takes a SparkSession and the folder that holds `documents.parquet`,
`pages.parquet`, `labels.parquet` or `embeddings.parquet`, works on whole tables and whole texts, and returns a DataFrame.
Intermediate tables go to the folder named by the session's `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm import (
    centroids, filter_audit, fingerprints, html_text, license_scan, packing, pieces, quality, repeated_text, secret_scan,
    simhash, token_counts, token_files, tokens,
)
from cumulus.llm.storage import fresh_folder
from cumulus.sources.tables import read_table


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id of its group of near-duplicates."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read them back: place, length and checksum of each."""
    out = fresh_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), out, tokens.default_tokenizer())
    return token_files.read_token_files(spark, out).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Bottom-k fingerprints of every text and an edited copy, with their likeness."""
    return fingerprints.fingerprint_documents(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the token ids of all documents into as few training sequences as possible."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokens.default_tokenizer())


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.extract_main_text(read_table(spark, folder, "pages"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Figures of every document and whether the quality rules keep it."""
    return quality.judge_quality(read_table(spark, folder, "documents"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into pieces and decode it again: length, checksum, and whether the text came back."""
    model = pieces.default_model()
    coded = pieces.decode_texts(pieces.encode_texts(read_table(spark, folder, "documents"), model), model)
    return coded.select(
        "doc_id", F.size("pieces").cast("bigint").alias("n_pieces"),
        F.crc32(F.array_join("pieces", ",")).alias("pieces_crc32"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("same_text"),
    )


def _span_text(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, secret_scan.KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, by kind and place."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        # The function given to F.filter may have one parameter only: a second one gets the place in the array.
        return F.size(F.filter("spans", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("bigint")

    by_pattern = F.filter("spans", lambda s: s["kind"] < secret_scan.KINDS.index("entropy"))
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in secret_scan.PATTERNS],
        F.sha2(_span_text(by_pattern), 256).alias("base_sha256"), _span_text(F.col("spans")).alias("spans"),
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    cut = repeated_text.without_repeats(read_table(spark, folder, "documents"))
    sizes = F.transform("removed", lambda s: s["end"] - s["begin"])
    return cut.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.aggregate(sizes, F.lit(0).cast("bigint"), lambda a, n: a + n).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest centroid of every embedding, and how tight the clusters are."""
    return centroids.cluster_vectors(read_table(spark, folder, "embeddings"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove per language, in every order, and the fair share of each."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return filter_audit.audit_filters(filter_audit.count_failures(docs, labels))


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one sequence."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), token_counts.default_tokenizer())
