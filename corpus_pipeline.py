"""Prepare a text corpus for training: filter, deduplicate, clean and pack its documents.

Every stage works on all that its predecessor kept and is written before the next
one starts, so a failed run loses at most one stage.  All stages but the last return
the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm import packing, quality, repeated_text, secret_scan, simhash, tokens
from cumulus.llm.storage import stored
from cumulus.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.drop_low_quality(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest doc_id."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that repeat earlier text; a document keeps its row even if no text is left."""
    cut = repeated_text.without_repeats(docs, whole_characters=True)
    changed = F.when(F.size("removed") > 0, F.decode("kept", "UTF-8")).otherwise(F.col("text"))
    return _with_text(cut.withColumn("text", changed).drop("removed", "kept"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials by a mask."""
    return _with_text(docs.withColumn("text", secret_scan.mask_secrets(F.col("text"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of the remaining documents into training sequences."""
    return packing.pack_documents(docs, tokens.default_tokenizer())


def _with_text(docs: DataFrame) -> DataFrame:
    """`docs` with n_chars, if it has that column, in step with the text."""
    return docs.withColumns({"n_chars": F.length("text").cast("bigint")} if "n_chars" in docs.columns else {})


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in `folder`; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
