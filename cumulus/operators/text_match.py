"""Exact search for the most similar text by edit distance, without comparing all pairs.

Most texts have a match within a few edits.  An edit touches at most two of a text's
letter pairs, so of any 2k + 1 of them one is left in every text within k edits.
Texts are therefore joined on their 2k + 1 rarest letter pairs, which finds all
matches within k edits.  Whoever has none is compared with the texts whose length
and letters allow a distance as small as the best one found so far.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.operators.joins import LOOKUP_MAX_ROWS, small_side

NEAR_EDITS = 4


def plain_form(text: Column) -> Column:
    """A text without case, accents and surplus white space, in decomposed Unicode form."""
    def plain(texts: pd.Series) -> pd.Series:
        import unicodedata

        def one(t: str | None) -> str | None:
            if t is None:
                return None
            letters = (c for c in unicodedata.normalize("NFD", t) if not unicodedata.category(c).startswith("M"))
            return " ".join("".join(letters).lower().split())

        return texts.map(one)

    return F.pandas_udf(plain, "string")(text)


def _letter_pairs(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(text) - 1), lambda i: F.substring(text, i, F.lit(2)))


def _letters(text: Column) -> Column:
    return F.array_distinct(F.split(text, ""))


def _best(pairs: DataFrame) -> DataFrame:
    """Of pairs (text, plain, key, form), each text's nearest key; the smallest key wins a tie."""
    compared = pairs.select("text", F.struct(F.levenshtein("plain", "form").alias("distance"), "key").alias("m"))
    return compared.groupBy("text").agg(F.min("m").alias("m")).select("text", "m.key", "m.distance")


def nearest_texts(texts: DataFrame, candidates: DataFrame, edits: int = NEAR_EDITS) -> DataFrame:
    """For each `text`, the `key` of `candidates` with the smallest edit distance between their plain forms.

    `texts` has the distinct columns text and plain, `candidates` key and form.  Both are read
    several times, so pass stored tables.  Returns text, key and distance; without candidates, nothing.
    """
    pairs_needed = 2 * edits + 1
    grams = candidates.filter(F.length("form") > 1).select("key", "form", F.explode(F.array_distinct(_letter_pairs(F.col("form")))).alias("gram"))
    frequency = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("times"))
    rarest = Window.partitionBy("text").orderBy(F.coalesce("times", F.lit(0)), "gram")
    probes = (
        texts.filter(F.length("plain") > 1).select("text", "plain", F.explode(_letter_pairs(F.col("plain"))).alias("gram"))
        .join(small_side(frequency, LOOKUP_MAX_ROWS, bounded_by=candidates), "gram", "left")
        .withColumn("place", F.row_number().over(rarest)).filter(F.col("place") <= pairs_needed)
        .select("text", "plain", "gram").distinct()
    )
    close = _best(probes.join(grams, "gram"))
    settled = (F.col("distance") <= edits) & (F.length("plain") > pairs_needed)

    shortest = candidates.select(F.min(F.length("form"))).scalar()
    # No text is farther from another than the longer of the two is long.
    open_texts = texts.join(close, "text", "left").filter(~F.coalesce(settled, F.lit(False))).select(
        "text", "plain", F.least("distance", F.greatest(F.length("plain"), shortest)).alias("most")
    )
    by_length = candidates.select("key", "form", F.length("form").alias("length"))
    allowed = F.sequence(F.greatest(F.length("plain") - F.col("most"), F.lit(0)), F.length("plain") + F.col("most"))
    possible = (
        open_texts.filter("most IS NOT NULL").withColumn("length", F.explode(allowed))
        .join(small_side(by_length, LOOKUP_MAX_ROWS), "length")
        .filter(F.size(F.array_except(_letters(F.col("plain")), _letters(F.col("form")))) <= F.col("most"))
        .filter(F.size(F.array_except(_letters(F.col("form")), _letters(F.col("plain")))) <= F.col("most"))
    )
    near = texts.join(close, "text").filter(settled).select("text", "key", "distance")
    return near.unionByName(_best(possible))
